"""Cluster near-duplicate documents by the probability Jaccard similarity of their weighted word shingles.

1. Sketch every text in one pass. A partial aggregation collapses any number of exact duplicates into one node.
2. Compare the full signatures of nodes that share an LSH band, producing small candidate groups.
3. Reread the candidate texts and compute their exact similarity. Only these verified links form clusters. A Bloom
   filter keeps most other texts out of that shuffle.

Large numbers of texts that share a passage and little else collide in the same bands. They form one candidate group
without being compared, and a prefix filter then splits that group, so the cost stays linear.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallywick.llm.bloom import split_by_bloom_filter
from tallywick.llm.frames import (
    with_shuffle_hash_hint,
    map_texts,
    row_key,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallywick.llm.linking import (
    BLOCK_MEMBERS,
    link_all,
    link_within_groups,
    connected_components,
)
from tallywick.llm.prefix_filter import regroup_by_rare_elements
from tallywick.llm.probminhash import (
    min_signature_matches,
    probability_jaccard,
    pairwise_weight_overlap,
    compute_signatures,
)
from tallywick.llm.ragged import RaggedArray, lengths_to_offsets
from tallywick.llm.words import (
    SHINGLE_WORDS,
    TokenizedTexts,
    mix64,
    shingles,
    row_value_counts,
)
from tallywick.operators.joins import salted_join
from tallywick.session import stored

_FILTER_FALSE_NEGATIVE_RATE = 1e-6
_SMALL_GROUP_SIZE = 4


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Link texts whose similarity is at least ``threshold`` and cluster them by connected component.

    Word comparison ignores case and punctuation. A shingle that occurs n times in a text has weight 1 + ln n, and a
    text with fewer than ``shingle_words`` words is a single shingle. The false negative rate for a pair exactly at
    the threshold is (1 - threshold ** band_rows) ** bands, or 6 in 100,000 by default, and falls below 3 in 10 million
    at a similarity of 0.85. Pairs below the threshold are never linked directly, and bucket sizes are not capped.

    A text with no words matches only identical texts, with null treated as empty. Rows are keyed by both id and
    text, so ids may be null or duplicated. Texts are never truncated, other columns are unaffected regardless of
    their names, and empty input produces an empty result.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_rows: int = 6
    block_members: int = BLOCK_MEMBERS
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``class_id`` (the smallest id in the cluster) and ``class_size`` for each row of ``docs``."""
        row_digests, digest_groups = self._classify(docs)
        digest_groups = stored(digest_groups, "copies")
        cluster_stats = digest_groups.groupBy("root").agg(
            F.min("lowest.key.id").alias("class_id"), F.sum("copies").alias("size")
        )
        clusters = salted_join(
            digest_groups.select("digest", "root"), cluster_stats, ["root"]
        )
        return salted_join(row_digests, clusters, ["digest"]).select(
            col("key.id").alias(self.id_column),
            "class_id",
            col("size").alias("class_size"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping one unchanged row per cluster: the one with the smallest id, nulls last."""
        key = row_key(self.id_column, self.text_column)
        key_column = unique_column_name(docs, "key")
        row_digests, digest_groups = self._classify(docs)
        canonical_keys = stored(
            digest_groups.groupBy("root")
            .agg(F.min("lowest")["key"].alias(key_column))
            .select(key_column),
            "keepers",
        )
        # A canonical key that occurs more than once also counts as a duplicate, so its rows are deduplicated too.
        count_deltas = row_digests.select("key", lit(1).alias("rows")).union(
            canonical_keys.withColumn("rows", lit(-1))
        )
        duplicate_keys = (
            count_deltas.groupBy("key")
            .agg(F.sum("rows").alias("rows"))
            .where("rows > 0")
            .select("key")
        )
        possible_duplicates, unique_docs = split_by_bloom_filter(
            docs, key, stored(duplicate_keys, "surplus")
        )
        canonical_docs = possible_duplicates.withColumn(key_column, key).join(
            with_shuffle_hash_hint(canonical_keys), key_column, "semi"
        )
        return unique_docs.union(
            canonical_docs.dropDuplicates([key_column]).drop(key_column)
        )

    def _classify(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``key`` and ``digest``, and each digest's ``copies`` count, ``lowest`` row and ``root``."""
        key = row_key(self.id_column, self.text_column)
        texts = docs.select(
            key.alias("key"), sanitize_text(self.text_column).alias("text")
        )
        sketch = map_texts(
            "text", self._sketch, "digest binary, signature binary, buckets array<long>"
        )
        sketches = (
            with_struct_fields(texts, sketch)
            .drop("text")
            .withColumn("node", monotonically_increasing_id())
        )
        sketches = stored(sketches, "sketches")
        canonical_row = F.min(struct(col("key.id").isNull(), "key", "node")).alias(
            "lowest"
        )
        digest_groups = sketches.groupBy("digest").agg(
            canonical_row, count("*").alias("copies")
        )
        digest_groups = stored(
            digest_groups.withColumn("node", col("lowest.node")), "copies"
        )

        candidate_groups = self._families(
            sketches.join(
                with_shuffle_hash_hint(digest_groups.select("node")), "node", "semi"
            )
        )
        candidate_keys = stored(
            digest_groups.join(with_shuffle_hash_hint(candidate_groups), "node").select(
                "group", "node", "lowest.key"
            ),
            "families",
        )
        payload = map_texts("text", self._shingles, "binary").alias("payload")
        candidate_texts = split_by_bloom_filter(texts, col("key"), candidate_keys)[0]
        members = (
            candidate_texts.join(with_shuffle_hash_hint(candidate_keys), "key")
            .dropDuplicates(["key"])
            .select("group", "node", payload)
        )
        link = partial(
            link_within_groups,
            matcher=self._exact_matcher,
            block_members=self.block_members,
        )
        regroup = partial(
            regroup_by_rare_elements,
            weigh=_decode_weighted_sets,
            threshold=self.threshold,
        )
        roots = connected_components(
            link(
                members, link_diverse=lambda group_members: link(regroup(group_members))
            )
        )
        clustered_digests = digest_groups.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        return sketches.select("key", "digest"), clustered_digests

    def _families(self, nodes: DataFrame) -> DataFrame:
        """Assign a candidate ``group`` to each ``node`` whose signature may match another. Links never span groups."""
        nodes = stored(nodes.select("node", "signature", "buckets"), "nodes")
        bucket_entries = nodes.select("node", explode("buckets").alias("group"))
        shared_buckets = (
            bucket_entries.groupBy("group").count().where("count > 1").select("group")
        )
        collisions = salted_join(
            bucket_entries, with_shuffle_hash_hint(shared_buckets), ["group"]
        )
        members = nodes.selectExpr("node", "signature AS payload").join(
            with_shuffle_hash_hint(collisions), "node"
        )
        min_matches = min_signature_matches(
            self.bands * self.band_rows, self.threshold, _FILTER_FALSE_NEGATIVE_RATE
        )
        matcher = partial(_signature_matcher, min_matches)
        roots = connected_components(
            link_within_groups(
                members, matcher, self.block_members, link_diverse=link_all
            )
        )
        return roots.selectExpr(
            "root AS group", "explode(array(node, root)) AS node"
        ).distinct()

    def _sketch(self, texts: pa.Array) -> pa.Array:
        word_hashes = TokenizedTexts.normalised(texts).hashes
        digests = [
            xxhash.xxh3_128_digest(
                word_hashes[row] if length else texts[row].as_buffer()
            )
            for row, length in enumerate(word_hashes.lengths())
        ]
        elements, counts = row_value_counts(shingles(word_hashes, self.shingle_words))
        signatures = compute_signatures(
            elements, _log_tf_weights(counts), self.bands * self.band_rows
        )
        has_words = word_hashes.lengths() > 0
        buckets = mix64(
            signatures[has_words].reshape(-1, self.band_rows).sum(axis=1)
        ).view(np.int64)
        # One byte per position is enough for filtering, since collisions can only cause false positives.
        low_bytes = RaggedArray(
            signatures.astype(np.uint8).ravel(),
            np.arange(len(texts) + 1) * signatures.shape[1],
        )
        columns = [pa.array(digests, pa.binary()), low_bytes.to_binary()]
        columns.append(
            RaggedArray(buckets, lengths_to_offsets(has_words * self.bands)).to_lists()
        )
        return pa.StructArray.from_arrays(columns, ["digest", "signature", "buckets"])

    def _shingles(self, texts: pa.Array) -> pa.Array:
        return shingles(
            TokenizedTexts.normalised(texts).hashes, self.shingle_words
        ).to_binary()

    def _exact_matcher(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        elements, flat_weights = _decode_weighted_sets(
            pa.array(payloads, pa.large_binary())
        )
        weights = RaggedArray(flat_weights, elements.offsets)
        overlaps = (
            pairwise_weight_overlap(elements, weights.values)
            if len(payloads) > _SMALL_GROUP_SIZE
            else None
        )

        def find_matches(member: int, candidates: np.ndarray) -> np.ndarray:
            if overlaps is not None:
                p = overlaps[member, candidates]
                q = overlaps[candidates, member]
                candidates = candidates[
                    p * q > (self.threshold - 1e-3) * (p + q - p * q)
                ]
            weighted_set = elements[member], weights[member]
            similarities = np.array(
                [
                    probability_jaccard(
                        *weighted_set, elements[candidate], weights[candidate]
                    )
                    for candidate in candidates
                ]
            )
            return candidates[similarities >= self.threshold - 1e-9]

        return find_matches


def _signature_matcher(
    needed: int, payloads: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(len(payloads), -1)
    return lambda member, candidates: candidates[
        (signatures[candidates] == signatures[member]).sum(axis=1, dtype=np.int16)
        >= needed
    ]


def _decode_weighted_sets(payloads: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    elements, counts = row_value_counts(RaggedArray.from_bytes(payloads, np.uint64))
    return elements, _log_tf_weights(counts)


def _log_tf_weights(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)
