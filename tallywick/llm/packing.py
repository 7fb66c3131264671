"""Pack tokenized documents into training sequences with little padding and no unnecessary splits."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallywick.functions.columns import as_column, as_columns, quoted
from tallywick.llm.frames import iter_text_slices, sanitize_text, get_column_type
from tallywick.llm.ragged import RaggedArray, concat_ranges
from tallywick.llm.tokens import ENCODE_BATCH_BYTES, Encoder, read_tokenizer
from tallywick.operators.bounded import collect_bounded, create_local_dataframe
from tallywick.operators.joins import lookup_join
from tallywick.session import ship_package, get_shuffle_partitions, stored

SEQUENCE_TOKENS = 1024


def tokenize_pieces(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    literal_specials: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into pieces only if they exceed ``capacity``.

    Returns the id column, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Every piece of a document after the first has exactly ``capacity`` tokens.
    A null or empty text produces one piece containing ``end_id``. Each row is a separate document regardless of its
    id, other columns are dropped, and empty input produces no pieces. Special token strings are encoded as the
    tokenizer's special tokens. Set ``literal_specials`` to encode them as ordinary text.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_package()
    tokenizer_definition = read_tokenizer(tokenizer_path)
    column_names = [id_column, "piece", "start", "length", "ids"]

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_definition, literal_specials)
            for row_slice in iter_text_slices(batch["text"], ENCODE_BATCH_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice])
                token_counts = token_ids.lengths() + 1
                piece_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                ends = token_counts[doc_indices] - capacity * (
                    piece_counts[doc_indices] - 1 - piece_indices
                )
                starts = np.maximum(ends - capacity, 0)
                piece_tokens = RaggedArray(
                    np.insert(token_ids.values, token_ids.offsets[1:], end_id),
                    np.append(0, np.cumsum(ends - starts)),
                )
                columns = [
                    batch["id"][row_slice].take(doc_indices),
                    piece_indices.astype(np.int32),
                    starts,
                    ends - starts,
                ]
                yield pa.record_batch(
                    [*columns, piece_tokens.to_binary()], names=column_names
                )

    texts = docs.select(
        as_column(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"{quoted(id_column)} {get_column_type(docs, id_column)}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence using minimum bin slack.

    The whole corpus is treated as one bin packing problem. The plan depends only on the histogram of piece lengths,
    which has at most ``capacity`` entries. Spark then ranks the pieces of each length and joins them to their
    placements, so no single task processes all pieces of a length.

    Pieces of equal length are ordered by a hash of ``key_columns``. Duplicate rows are placed separately.
    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    sort_key = xxhash64(*as_columns(key_columns))
    length = when(col("length").between(1, capacity), col("length")).cast("long")
    ranking_columns = [
        length.alias("length"),
        sort_key.alias("order"),
        pmod(sort_key, lit(8 * get_shuffle_partitions(spark))).alias("salt"),
    ]
    salted_pieces = stored(
        pieces.select(
            struct(*as_columns(pieces.columns)).alias("row"), *ranking_columns
        ),
        "pieces",
    )
    counts = stored(salted_pieces.groupBy("length", "salt").count(), "piece-counts")
    histogram = dict(
        collect_bounded(counts.groupBy("length").sum("count"), "lengths", capacity + 1)
    )
    if None in histogram:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("order")) - 1
    )
    ranked = (
        salted_pieces.withColumn("within", local_rank)
        .join(
            counts.select("length", "salt", rank_offset.alias("earlier")),
            ["length", "salt"],
        )
        .selectExpr("row", "length", "earlier + within AS rank")
    )
    schema = "length long, first_rank long, end_rank long, each long, first_sequence long, first_offset long"
    placements = create_local_dataframe(
        spark, _iter_placements(minimum_slack_plan(histogram, capacity)), schema
    )
    assigned = lookup_join(ranked, placements, ["length"]).where(
        "first_rank <= rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        *[
            f"row.{quoted(name)}"
            for name in pieces.drop("sequence_id", "offset").columns
        ],
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the piece ``lengths`` for the attention mask."""
    grouped_pieces = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    return grouped_pieces.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
        "parts.length AS lengths",
    )


def minimum_slack_plan(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter[int], int]]:
    """Return combinations of piece lengths, each with the number of sequences that use it (Gupta and Ho, 1999).

    Each sequence starts with the longest remaining piece (Fleszar and Hindi, 2002) and is filled with the combination
    that leaves the least slack. That combination stays optimal until one of its lengths is exhausted, so all of its
    repetitions are allocated in one step and the cost does not depend on the number of pieces.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    plan = []
    while remaining:
        max_length = next(iter(remaining))
        combination = _solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        combination[max_length] += 1
        num_sequences = min(
            remaining[length] // piece_count
            for length, piece_count in combination.items()
        )
        plan.append((combination, num_sequences))
        for length, piece_count in combination.items():
            remaining[length] -= piece_count * num_sequences
            if not remaining[length]:
                del remaining[length]
    return plan


def _solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Select the pieces with the largest total length that fits in ``capacity``.

    Bit ``s`` of ``reachable_sums`` is set if some subset sums to ``s``. Lengths must be in descending order. The
    search stops at the first exact fit, which saves short pieces for later sequences.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        count = min(count, capacity // length)
        batch_size = 1
        while count and not reachable_sums >> capacity:
            batch_size = min(batch_size, count)
            steps.append((length, batch_size, reachable_sums))
            reachable_sums |= (reachable_sums << length * batch_size) & capacity_mask
            count = count - batch_size
            batch_size = 2 * batch_size
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = Counter()
    for length, batch_size, previous_sums in reversed(steps):
        if not previous_sums >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def _iter_placements(
    plan: Sequence[tuple[Counter[int], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, pieces per sequence and starting position for each length in each combination."""
    next_rank, first_sequence = Counter(), 0
    for combination, num_sequences in plan:
        offset = 0
        for length, piece_count in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + piece_count * num_sequences, piece_count, first_sequence, offset
            next_rank[length] += piece_count * num_sequences
            offset += piece_count * length
        first_sequence += num_sequences
