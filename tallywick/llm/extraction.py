"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of the same host."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
)
from xxhash import xxh3_64_intdigest

from tallywick.functions.columns import as_column, quoted
from tallywick.llm.articles import find_article_blocks
from tallywick.llm.frames import iter_batches, map_rows, sanitize_text, get_column_type
from tallywick.llm.markup import parse_page
from tallywick.llm.wrappers import Term, align_page, generalise, build_page_expression
from tallywick.operators.joins import lookup_join
from tallywick.session import stored

_HOST = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BATCH_CHARS = 8 << 20
_SALT_BUCKETS = 256
_MAX_CACHE_CHARS = 8 << 20


def infer_wrappers(
    pages: DataFrame,
    max_terms: int = 2000,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Infer a ``wrapper`` (as JSON) for each ``host`` from all its pages, independent of input partitioning.

    Pages are never shuffled. Pages with the same shape are merged map-side, and each host's shapes are merged in a
    salted two-stage aggregation, so even a skewed host with a third of all pages is not a bottleneck.

    Wrappers with more than ``max_terms`` terms are flagged ``is_large``. They are not truncated, but are sent once
    per group of pages instead of being joined to every page, so the limit does not affect the extracted text.
    """
    rows = pages.select(
        _extract_host(url_column), sanitize_text(html_column).alias("html")
    )
    shapes = stored(
        map_rows(
            rows,
            _merge_pages_by_shape,
            "host string, salt long, shape long, wrapper string",
        ),
        "shapes",
    )
    salted = shapes.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "shape"
    )
    partials = map_rows(
        salted, _merge_sorted_wrappers, "host string, shape long, wrapper string"
    )
    by_host = partials.repartition("host").sortWithinPartitions("host", "shape")
    merged = map_rows(
        by_host.select("host", lit(0), "shape", "wrapper"),
        _merge_sorted_wrappers,
        partials.schema.toDDL(),
    )
    is_large = f"json_array_length(wrapper) > {max_terms} AS is_large"
    return stored(merged.selectExpr("host", "wrapper", is_large), "wrappers")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL and article ``text`` of each page, with blocks joined by a single space in page order.

    Each page is aligned with its host's wrapper; ``wrappers`` defaults to ``infer_wrappers(pages)``. The wrapper's
    slots and the page's markup determine the article boundaries, and all prose within them is kept. Static template
    text and link lists are removed, as is anything that tags, classes or roles identify as menus, ads, notices, forms
    or comments. Nothing is filtered by size, and pages are parsed in full regardless of length or depth.

    Null or empty HTML produces empty text. URLs without a host, including nulls, share one wrapper, and a page from
    an unknown host is used as its own wrapper. Every row is returned, including duplicates. Other columns are
    dropped. Empty input produces no rows.
    """
    if wrappers is None:
        wrappers = infer_wrappers(pages, url_column=url_column, html_column=html_column)
    rows = pages.select(
        as_column(id_column).alias("id"),
        make_valid_utf8(as_column(url_column)).alias("url"),
        sanitize_text(html_column).alias("html"),
        _extract_host(url_column),
    )
    schema = f"{quoted(id_column)} {get_column_type(pages, id_column)}, {quoted(url_column)} string, text string"
    wrapper_lookup = wrappers.selectExpr(
        "host", "if(is_large, NULL, wrapper) AS wrapper", "is_large"
    )
    joined = lookup_join(rows, wrapper_lookup, ["host"], "left")
    texts = map_rows(
        joined.where("is_large IS NOT TRUE").drop("host", "is_large"),
        _extract_joined_pages,
        schema,
    )
    large_wrappers = wrappers.where("is_large").select("host", "wrapper")
    if large_wrappers.isEmpty():
        return texts
    return texts.union(
        map_rows(
            _colocate_with_wrappers(rows, large_wrappers),
            _extract_colocated_pages,
            schema,
        )
    )


def extract_article_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    expression, blocks = build_page_expression(parse_page(html), pages=0)
    aligned = align_page(wrapper, expression) if wrapper else expression
    return " ".join(
        blocks[index] for index in sorted(find_article_blocks(aligned, blocks))
    )


def _extract_host(url_column: str) -> Column:
    return lower(regexp_extract(sanitize_text(url_column), _HOST, 1)).alias("host")


def _merge_pages_by_shape(rows: Iterator[tuple]) -> Iterator[tuple]:
    for batch in iter_batches(rows, lambda row: 256 + len(row[1]), _BATCH_CHARS):
        merged: dict[tuple[str, int], Term] = {}
        for host, html in batch:
            expression = build_page_expression(parse_page(html))[0]
            shape_signature = [
                (term.label, len(term.body), term.is_optional)
                for term in expression.walk()
            ]
            key = host, xxh3_64_intdigest(repr(shape_signature).encode()) >> 1
            merged[key] = (
                generalise(merged[key], expression) if key in merged else expression
            )
        for (host, shape), expression in merged.items():
            yield host, shape % _SALT_BUCKETS, shape, expression.to_json()


def _merge_sorted_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Merge wrappers grouped by the first two columns. Rows must be sorted by the first three."""
    for key, group in groupby(rows, itemgetter(0, 1)):
        by_shape = (
            (Term.from_json(row[3]) for row in shape_rows)
            for _, shape_rows in groupby(group, itemgetter(2))
        )
        yield *key, reduce(
            generalise, (reduce(generalise, wrappers) for wrappers in by_shape)
        ).to_json()


def _colocate_with_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Bucket the pages of the hosts in ``wrappers``, preceding each bucket with a row holding only its wrapper.

    Each host gets one bucket, plus one per wrapper size of HTML (or per ``_BATCH_CHARS``, if larger), so the
    replicated wrappers grow no faster than the page data.
    """
    with_sizes = lookup_join(
        rows, wrappers.selectExpr("host", "length(wrapper) AS size"), ["host"]
    )
    num_buckets = expr(
        f"1 + sum(octet_length(html)) DIV greatest(max(size), {_BATCH_CHARS}) AS parts"
    )
    bucket_counts = stored(with_sizes.groupBy("host").agg(num_buckets), "host-parts")
    salted_pages = lookup_join(rows, bucket_counts, ["host"]).withColumn(
        "part", expr("pmod(xxhash64(id, url, html), parts)")
    )
    replicas = wrappers.join(bucket_counts, "host").withColumn(
        "part", expr("explode(sequence(0L, parts - 1))")
    )
    colocated = salted_pages.unionByName(
        replicas, allowMissingColumns=True
    ).repartition("host", "part")
    return colocated.sortWithinPartitions("host", "part", isnull("wrapper")).select(
        "id", "url", "html", "wrapper"
    )


def _extract_colocated_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    current_wrapper = None
    for page_id, url, html, wrapper in rows:
        if wrapper:
            current_wrapper = Term.from_json(wrapper)
        else:
            yield page_id, url, extract_article_text(html, current_wrapper)


def _extract_joined_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
    cache: dict[str, Term] = {}
    cache_chars = 0
    for page_id, url, html, wrapper in rows:
        if wrapper and wrapper not in cache:
            if cache_chars > _MAX_CACHE_CHARS:
                cache, cache_chars = {}, 0
            cache[wrapper], cache_chars = Term.from_json(wrapper), cache_chars + len(
                wrapper
            )
        yield page_id, url, extract_article_text(html, cache.get(wrapper))
