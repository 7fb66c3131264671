"""Split a large group of weighted sets by their rarest elements without separating any similar pair.

Sort a group's elements by ascending frequency. Two members have no overlap before their first common element, so if
``p`` and ``q`` are the fractions of their weights from that element onward, their probability Jaccard similarity is at
most ``pq / (p + q - pq)``. This is the positional prefix filter of Xiao, Wang, Lin and Yu (2008). Texts that share only
a frequent passage are pruned at that passage and never compared, no matter how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tallywick.llm.frames import with_shuffle_hash_hint, iter_text_slices
from tallywick.llm.linking import connected_components
from tallywick.llm.ragged import RaggedArray
from tallywick.operators.joins import salted_join
from tallywick.session import stored

_ROUNDING_TOLERANCE = 1e-6
_ELEMENT_KEY_COLUMNS = ["group", "element"]


def regroup_by_rare_elements(
    members: DataFrame,
    weigh: Callable[[pa.Array], tuple[RaggedArray, np.ndarray]],
    threshold: float,
) -> DataFrame:
    """Return the ``members`` that may match another at ``threshold``, in smaller groups that keep such pairs together.

    ``members`` has the columns ``group``, ``node`` and ``payload``, with one row per node. ``weigh`` returns the
    distinct elements and weights for a batch of payloads. Each new group takes the id of its hub, the node with the
    most incoming candidate edges.
    """

    def compute_normalized_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        ):
            elements, weights = weigh(rows["payload"])
            row_indices = elements.owners()
            element_columns = {
                "element": elements.values.view(np.int64),
                "share": weights / np.bincount(row_indices, weights)[row_indices],
            }
            yield pa.record_batch(
                {
                    "group": rows["group"].take(row_indices),
                    "node": rows["node"].take(row_indices),
                    **element_columns,
                }
            )

    members = stored(members.select("group", "node", "payload"), "members")
    min_similarity = threshold - _ROUNDING_TOLERANCE
    element_weights = stored(
        members.mapInArrow(
            compute_normalized_weights,
            "group long, node long, element long, share double",
        ),
        "shares",
    )
    shared_elements = salted_join(
        element_weights,
        with_shuffle_hash_hint(
            element_weights.groupBy(_ELEMENT_KEY_COLUMNS).count().where("count > 1")
        ),
        _ELEMENT_KEY_COLUMNS,
    )
    suffix_weight = F.sum("share").over(
        Window.partitionBy("node").orderBy(desc("count"), "element")
    )
    prefixes = stored(
        shared_elements.withColumn("p", suffix_weight).where(
            col("p") >= min_similarity
        ),
        "prefixes",
    )

    # If two nodes sharing an element satisfy the bound, both also satisfy it with the node of largest suffix weight.
    max_suffix_nodes = prefixes.groupBy(_ELEMENT_KEY_COLUMNS).agg(
        expr("max(struct(p AS q, node AS root)) AS best")
    )
    candidate_pairs = salted_join(
        prefixes,
        with_shuffle_hash_hint(
            max_suffix_nodes.select(*_ELEMENT_KEY_COLUMNS, "best.*")
        ),
        _ELEMENT_KEY_COLUMNS,
    )
    candidate_pairs = candidate_pairs.where(
        f"node != root AND p * q >= {min_similarity}D * (p + q - p * q)"
    )
    edges = stored(candidate_pairs.select("node", "root").distinct(), "edges")

    components = stored(
        connected_components(edges)
        .selectExpr("root", "explode(array(node, root)) AS node")
        .distinct(),
        "parts",
    )
    in_degrees = edges.groupBy(col("root").alias("node")).count()
    hubs = (
        components.join(in_degrees, "node")
        .groupBy("root")
        .agg(expr("max(struct(count, node)).node AS group"))
    )
    group_assignments = salted_join(components, hubs, ["root"]).select("group", "node")
    return members.drop("group").join(with_shuffle_hash_hint(group_assignments), "node")
