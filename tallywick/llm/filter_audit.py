"""Measure overlap between document filters: per-step removal counts for every filter order, and Shapley attribution.

Filters are modelled as players in a cooperative game, where a coalition's value is the number of documents rejected
by any of its filters. Only the set of filters a document fails matters, so one aggregation reduces each corpus group
to a count per set. Each step of each order is the difference between two coalition values, and a filter's Shapley
value is the potential of all filters minus the potential of the remaining ones (Hart and Mas-Colell, 1989). No text
is shuffled, and everything runs in the JVM.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tallywick.functions.columns import ColumnOrName, as_column, holds
from tallywick.llm.frames import with_shuffle_hash_hint, sanitize_text
from tallywick.session import stored

MAX_FILTERS = 7

_WORD = r"[^\x20\x09-\x0D]+"
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, own: int, before: int>>"


@dataclass(frozen=True)
class ExactDuplicateFilter:
    """Filter that rejects a document if any document in the table has the same text and a smaller id.

    Null text is treated as empty. Documents with a null id are never rejected and never cause a rejection.
    """

    text_column: str = "text"


def has_few_words(text: ColumnOrName, min_words: int = 200) -> Column:
    """Check for fewer than ``min_words`` words, split on ASCII whitespace. All rules treat null text as empty."""
    return size(_words(text)) < min_words


def has_few_distinct_words(text: ColumnOrName, min_percent: int = 50) -> Column:
    words = _words(text)
    return 100 * size(array_distinct(words)).cast("long") < min_percent * size(
        words
    ).cast("long")


def has_many_capitals(text: ColumnOrName, max_percent: int = 2) -> Column:
    """Check whether more than ``max_percent`` percent of the code points are uppercase A-Z."""
    uppercase_count = regexp_count(sanitize_text(text), lit("[A-Z]"))
    return 100 * uppercase_count.cast("long") > max_percent * length(
        sanitize_text(text)
    ).cast("long")


def has_symbols(text: ColumnOrName, pattern: str = "[#$%&*|]") -> Column:
    return sanitize_text(text).rlike(pattern)


@dataclass(frozen=True)
class FilterAttribution:
    """Removal counts for every coalition (subset) of ``filters`` in each corpus group.

    ``coalitions`` has one row per ``part``, with its ``documents`` count and arrays indexed by coalition bitmask,
    where bit ``i`` represents filter ``i``. ``worth`` holds the coalition values, ``potential`` holds the potentials
    scaled by the number of filter orders, and ``losses`` holds one array like ``worth`` for each of the ``marks``.
    """

    filters: Sequence[str]
    marks: Sequence[str]
    coalitions: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        filters: Mapping[str, Column | ExactDuplicateFilter],
        group_column: ColumnOrName = "source",
        labels: DataFrame | None = None,
        label_predicates: Mapping[str, Column] | None = None,
        id_column: str = "doc_id",
    ) -> FilterAttribution:
        """Evaluate every filter on ``docs``. Each filter is a rejection predicate or an ``ExactDuplicateFilter``.

        ``label_predicates`` are conditions on ``labels`` that flag documents whose removal is counted separately.
        A document is flagged if any label row with its id matches. Null predicate results are treated as false.

        Duplicate rows are each counted. A null group becomes the empty string. Texts are never truncated, other
        columns are ignored regardless of name, and empty input produces no groups.
        """
        if not 1 <= len(filters) <= MAX_FILTERS:
            raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
        if bool(label_predicates) != (labels is not None):
            raise ValueError("labels and marks must be given together")
        results, label_predicates = _evaluate_filters(
            docs, list(filters.values()), group_column, id_column
        ), dict(label_predicates or {})
        if label_predicates:
            results = results.join(
                with_shuffle_hash_hint(
                    _aggregate_label_flags(labels, label_predicates.values(), id_column)
                ),
                "id",
                "left",
            )
        count_columns = [
            col("rows"),
            *[
                when(col(f"mark{i}"), col("rows")).otherwise(0)
                for i in range(len(label_predicates))
            ],
        ]
        counts = results.groupBy("part", "failed").agg(
            array(*map(F.sum, count_columns)).alias("tallies")
        )
        counts_by_group = counts.groupBy("part").agg(
            collect_list(struct("failed", "tallies")).alias("counts")
        )
        coalition_values = counts_by_group.select(
            "part",
            expr(
                "aggregate(counts, 0L, (total, each) -> total + each.tallies[0]) AS documents"
            ),
            _coalition_values(0, len(filters)).alias("worth"),
            array(
                *[
                    _coalition_values(1 + i, len(filters))
                    for i in range(len(label_predicates))
                ]
            ).alias("losses"),
        )
        return cls(
            list(filters),
            list(label_predicates),
            _with_shapley_potential(coalition_values, len(filters)),
        )

    def shapley_values(self) -> DataFrame:
        """Return total (``fails``) and exclusive (``unique_fails``) rejection counts per ``part`` and ``filter``.

        ``shapley_value`` is the number of documents the filter removes, averaged over all filter orders.
        """
        per_filter = self.coalitions.select(
            "*", posexplode(lit(list(self.filters))).alias("bit", "filter")
        )
        return per_filter.withColumn("own", expr("shiftleft(1, bit)")).select(
            "part",
            "filter",
            expr("worth[own] AS fails"),
            self._last_contribution("worth").alias("unique_fails"),
            (
                self._last_contribution("potential") / math.factorial(len(self.filters))
            ).alias("shapley_value"),
        )

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ">"
    ) -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts. Defaults to all orders.

        Counts the documents that are ``kept`` after the step, ``removed`` by it, ``redundant`` (rejected by its
        ``filter`` but already removed) and rejected by that filter only (``unique_fails``). ``<mark>_lost`` counts
        the removed documents with each label flag. ``shapley`` is the filter's removal count summed over all orders
        rather than averaged, so it stays an integer.
        """
        filter_masks = {name: 1 << i for i, name in enumerate(self.filters)}
        step_records = []
        for order in permutations(self.filters) if orders is None else orders:
            if len(set(order)) < len(order) or not set(order) <= filter_masks.keys():
                raise ValueError(f"{order} is not an order of distinct, known filters")
            for step_index, name in enumerate(order):
                step_info = {
                    "filter_order": separator.join(order),
                    "step": step_index + 1,
                    "filter": name,
                }
                step_records.append(
                    {
                        **step_info,
                        "own": filter_masks[name],
                        "before": sum(map(filter_masks.get, order[:step_index])),
                    }
                )
        return self.coalitions.select(
            "*", inline(from_json(lit(json.dumps(step_records)), _STEPS_SCHEMA))
        ).select(
            "part",
            "filter_order",
            "step",
            expr("documents - worth[before | own] AS kept"),
            _marginal_contribution("worth").alias("removed"),
            (expr("worth[own]") - _marginal_contribution("worth")).alias("redundant"),
            self._last_contribution("worth").alias("unique_fails"),
            *[
                _marginal_contribution(f"losses[{i}]").alias(f"{mark}_lost")
                for i, mark in enumerate(self.marks)
            ],
            self._last_contribution("potential").alias("shapley"),
            "filter",
        )

    def _last_contribution(self, array_expr: str) -> Column:
        full_mask = (1 << len(self.filters)) - 1
        return expr(f"{array_expr}[{full_mask}] - {array_expr}[{full_mask} - own]")


def _words(text: ColumnOrName) -> Column:
    return regexp_extract_all(sanitize_text(text), lit(_WORD), 0)


def _marginal_contribution(array_expr: str) -> Column:
    return expr(f"{array_expr}[before | own] - {array_expr}[before]")


def _evaluate_filters(
    docs: DataFrame,
    filters: Sequence[Column | ExactDuplicateFilter],
    group_column: ColumnOrName,
    id_column: str,
) -> DataFrame:
    """Return each distinct document's ``id``, ``part``, row count (``rows``) and bitmask of ``failed`` filters."""
    duplicate_filters = {
        i: doc_filter
        for i, doc_filter in enumerate(filters)
        if isinstance(doc_filter, ExactDuplicateFilter)
    }
    predicate_bits = [
        holds(doc_filter).cast("int") * (1 << i)
        for i, doc_filter in enumerate(filters)
        if i not in duplicate_filters
    ]
    evaluated = docs.select(
        as_column(id_column).alias("id"),
        coalesce(as_column(group_column).cast("string"), lit("")).alias("part"),
        sum(predicate_bits, lit(0)).alias("failed"),
        *[
            unhex(sha2(sanitize_text(doc_filter.text_column), 256)).alias(f"digest{i}")
            for i, doc_filter in duplicate_filters.items()
        ],
    )
    evaluated = stored(evaluated, "verdicts") if duplicate_filters else evaluated
    results = evaluated.groupBy(evaluated.columns).agg(count("*").alias("rows"))
    for i in duplicate_filters:
        # Include the id in the join key so that heavily duplicated texts do not skew the join.
        first_occurrences = evaluated.groupBy(f"digest{i}").agg(
            F.min("id").alias("id"), lit(True).alias("is_first")
        )
        results = results.join(
            with_shuffle_hash_hint(first_occurrences), ["id", f"digest{i}"], "left"
        )
        results = results.withColumn(
            "failed", expr(f"failed + if(is_first OR id IS NULL, 0, {1 << i})")
        ).drop("is_first")
    return results


def _aggregate_label_flags(
    labels: DataFrame, predicates: Iterable[Column], id_column: str
) -> DataFrame:
    flags = [
        bool_or(predicate).alias(f"mark{i}") for i, predicate in enumerate(predicates)
    ]
    return labels.groupBy(as_column(id_column).alias("id")).agg(*flags)


def _coalition_values(count_index: int, num_filters: int) -> Column:
    """For each coalition, sum the count at ``count_index`` over the failed-filter bitmasks that intersect it."""
    count_expr = f"if(each.failed & coalition > 0, each.tallies[{count_index}], 0)"
    removed_expr = f"aggregate(counts, 0L, (total, each) -> total + {count_expr})"
    return expr(
        f"transform(sequence(0, {(1 << num_filters) - 1}), coalition -> {removed_expr})"
    )


def _with_shapley_potential(coalition_values: DataFrame, num_filters: int) -> DataFrame:
    """Add ``potential`` using the recurrence ``P(S) = (v(S) + sum(P(S - {i}) for i in S)) / |S|``, ``P({}) = 0``.

    Ascending bitmask order visits each coalition after all of its subsets. Values are scaled by the number of
    filter orders, so every integer division is exact.
    """
    subset_sum_expr = " + ".join(
        f"if(coalition & {1 << i} > 0, known[coalition - {1 << i}], 0)"
        for i in range(num_filters)
    )
    potential_expr = f"({math.factorial(num_filters)} * worth[coalition] + {subset_sum_expr}) DIV bit_count(coalition)"
    merge_expr = f"(known, coalition) -> array_append(known, {potential_expr})"
    initial_expr = "cast(array(0) AS array<bigint>)"
    return coalition_values.withColumn(
        "potential",
        expr(
            f"aggregate(sequence(1, {(1 << num_filters) - 1}), {initial_expr}, {merge_expr})"
        ),
    )
