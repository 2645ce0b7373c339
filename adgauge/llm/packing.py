"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. A global bin-packing plan is computed from the
histogram of piece lengths, and each piece is assigned a slot by its rank among pieces of equal length.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adgauge.llm.bin_slack import BinPattern, minimum_slack_patterns
from adgauge.llm.byte_bpe import ByteBpe
from adgauge.llm.documents import Columns, map_batches, limit_arrow_batch_size, texts
from adgauge.llm.segments import ENCODE_BLOCK_BYTES
from adgauge.llm.text import (
    to_binary_array,
    blocks,
    sizes_to_offsets,
    offsets_to_row_ids,
    positions_within_rows,
    to_ragged_array,
)
from adgauge.operators.skew import broadcast_if_small, get_shuffle_partitions
from adgauge.session import create_local_df
from adgauge.sources.files import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str | Path, capacity: int, end_id: int
) -> DataFrame:
    """Encode each text with the ``tokenizer`` file, append ``end_id``, and split it to fit ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its
    ``length``, and its ``ids`` packed as little-endian uint32. Only a document's first piece can be
    shorter than ``capacity``. Null or empty text encodes to just ``end_id``. Duplicate rows and null
    ids are processed normally. Empty input returns no rows; other columns are ignored.
    """
    split_batches = partial(
        _split_into_pieces,
        tokenizer=ByteBpe(Path(tokenizer).read_text("utf-8")),
        capacity=capacity,
        end_id=end_id,
    )
    return map_batches(texts(docs), split_batches, PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack ``pieces`` by ``length``, assigning each a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, have no gaps and hold at most ``capacity`` tokens. All columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Rows of equal
    length are interchangeable, so ties and duplicate rows take the next available slot.

    Raises:
        ValueError: A length is null, below 1 or above ``capacity``.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("piece")
    )
    with limit_arrow_batch_size(spark):
        rows = materialize(
            rows.withColumn("row", monotonically_increasing_id()), "pieces"
        )
    # Map out-of-range lengths to 0 so that at most capacity + 1 rows are collected to the driver.
    length_key = when(col("length").between(1, capacity), col("length")).otherwise(0)
    patterns = minimum_slack_patterns(
        dict(rows.groupBy(length_key).count().collect()), capacity
    )

    # Ranking sorts and buffers rows several times, so drop the payload and join it back afterwards.
    ranked = _with_rank(rows.drop("piece")).join(
        broadcast_if_small(_build_slots(spark, patterns)), "length"
    )
    assignments = ranked.filter("rank >= first_rank AND rank < first_rank + bins")
    assignments = assignments.selectExpr(
        "row", "first_sequence + rank - first_rank AS sequence_id", "offset"
    )
    return rows.join(assignments, "row").select("piece.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _with_rank(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. The key is salted to avoid skew, as one length may dominate."""
    salted = rows.withColumn(
        "salt", pmod(xxhash64("row"), lit(get_shuffle_partitions(rows)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    local_rank = row_number().over(Window.partitionBy("length", "salt").orderBy("row"))
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("earlier") + local_rank - 1
    )


def _build_slots(spark: SparkSession, patterns: Sequence[BinPattern]) -> DataFrame:
    """Build one row per pattern slot, mapping a range of ranks one-to-one to the pattern's sequences."""
    slots = []
    next_rank = defaultdict(int)
    next_sequence = 0
    for lengths, n_bins in patterns:
        offset = 0
        for length in lengths:
            slots.append((length, next_rank[length], n_bins, next_sequence, offset))
            next_rank[length] += n_bins
            offset += length
        next_sequence += n_bins
    return create_local_df(
        spark,
        slots,
        "length long, first_rank long, bins long, first_sequence long, offset long",
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, capacity: int, end_id: int
) -> Iterator[Columns]:
    for block in blocks(batches, ENCODE_BLOCK_BYTES):
        ids, token_offsets = to_ragged_array(tokenizer.encode(block["text"]))
        token_counts = np.diff(token_offsets) + 1
        piece_offsets = sizes_to_offsets(-(-token_counts // capacity))
        doc_indices = offsets_to_row_ids(piece_offsets)
        piece_indices = positions_within_rows(piece_offsets)
        end = (token_counts[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        start = np.maximum(end - capacity, 0)
        yield {
            "doc_id": block["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                np.insert(ids, token_offsets[1:], end_id).astype("<u4"),
                sizes_to_offsets(end - start),
            ),
        }
