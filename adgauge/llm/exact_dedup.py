"""Exact deduplication using content-defined chunking.

Chunk boundaries depend on the content, so identical texts and passages produce identical chunks.
Chunk IDs are assigned by byte-for-byte comparison, which is the only step that shuffles text. Each
document is then represented by its ordered sequence of chunk IDs (the ``recipe`` column), and two
documents are duplicates if and only if their sequences match. Hash collisions cannot cause false matches.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    collect_list,
    count,
    inline,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from adgauge.llm.documents import (
    Columns,
    select_group_representatives,
    filter_kept_rows,
    map_batches,
    limit_arrow_batch_size,
    text_hash,
    texts,
)
from adgauge.llm.text import (
    GOLDEN,
    to_binary_array,
    blocks,
    is_space,
    to_list_array,
    sizes_to_offsets,
    row_sums,
    to_utf8_bytes,
    sliding_byte_windows,
)
from adgauge.operators.skew import broadcast_if_small
from adgauge.sources.files import Materializer, materialize, workspace

CHUNK_BYTES = 2048
# Chunks are deduplicated within blocks of this size before the shuffle. Any remaining hot keys are salted.
MERGED_BYTES = 4 << 20
COPIES_PER_TASK = 10_000
CHUNKED_SCHEMA = """doc_id bigint, text_hash bigint, text_sha256 string,
    slots array<bigint>, new_chunks array<struct<slot: bigint, content: binary>>"""


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each whitespace run to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's minimum ID), ``group_size``,
    ``kept``, ``text_sha256`` of the normalised text, and the ``text_hash`` required by ``filter_kept_rows``.

    Null and empty texts form one group; whitespace-only text equals a single space. Exactly one row
    is kept per group, even among fully duplicated rows, and a row with a null ID is kept only if all
    IDs in its group are null. Long texts are never shuffled as a single value. Empty input returns no
    rows, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as store, limit_arrow_batch_size(
        docs.sparkSession
    ):
        chunked_df = map_batches(
            texts(docs, text_hash()),
            partial(_chunk_documents, chunk_bytes=chunk_bytes),
            CHUNKED_SCHEMA,
        )
        chunked_df = store(
            chunked_df.withColumn("row", monotonically_increasing_id()), "chunked"
        )
        sequences_df = store(
            _build_chunk_sequences(
                chunked_df, _assign_chunk_ids(chunked_df, copies_per_task, store)
            ),
            "recipes",
        )
        groups_df = select_group_representatives(sequences_df, "recipe").select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash"
        )
        return materialize(groups_df, "exact_duplicates")


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the rows kept by ``exact_duplicates``, preserving all input columns."""
    return filter_kept_rows(docs, exact_duplicates(docs, chunk_bytes))


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the byte offsets of the chunks in a ragged array of texts.

    Chunk sizes range from a quarter of ``chunk_bytes`` to eight times it; a text's last chunk may be shorter.
    A candidate boundary follows each 8-byte window whose hash is below a threshold, so an edit only
    affects nearby boundaries.
    """
    min_size = max(8, chunk_bytes // 4)
    max_size = 8 * chunk_bytes
    candidates = (
        np.flatnonzero(
            sliding_byte_windows(data) * np.uint64(GOLDEN)
            < np.uint64((2**64 - 1) // chunk_bytes)
        )
        + 8
    )
    candidates_by_text = np.split(
        candidates, np.searchsorted(candidates, text_offsets[1:])
    )
    boundaries = [0]
    for text_candidates, end in zip(candidates_by_text, text_offsets[1:].tolist()):
        for candidate in [*text_candidates.tolist(), end]:
            boundaries.extend(range(boundaries[-1] + max_size, candidate, max_size))
            if candidate - boundaries[-1] >= (1 if candidate == end else min_size):
                boundaries.append(candidate)
    return np.array(boundaries)


def _assign_chunk_ids(
    chunked_df: DataFrame, copies_per_task: int, store: Materializer
) -> DataFrame:
    """Map each slot to its chunk ID, the lowest slot with identical content.

    Hot keys are salted to limit skew: chunks are compared within each salt bucket first, and then one
    representative per bucket is compared across buckets.
    """
    chunks_df = chunked_df.select(inline("new_chunks")).withColumn(
        "hash", xxhash64("content")
    )
    bucket_counts_df = chunks_df.groupBy("hash").agg(
        ceil(count("*") / copies_per_task).alias("parts")
    )
    hot_keys_df = broadcast_if_small(
        store(bucket_counts_df.filter("parts > 1"), "crowded")
    )
    bucket_ids_df = (
        chunks_df.join(hot_keys_df, "hash", "left")
        .withColumn("part", pmod(xxhash64("slot"), "parts"))
        .withColumn(
            "first", F.min("slot").over(Window.partitionBy("hash", "part", "content"))
        )
        .selectExpr(
            "slot",
            "first",
            "CASE WHEN parts > 1 AND slot = first THEN content END AS content",
        )
    )
    bucket_ids_df = store(bucket_ids_df, "compared")
    global_id = F.min("first").over(Window.partitionBy("content")).alias("identifier")
    global_ids_df = bucket_ids_df.filter(isnotnull("content")).select(
        "first", global_id
    )
    return bucket_ids_df.join(global_ids_df, "first", "left").selectExpr(
        "slot", "coalesce(identifier, first) AS identifier"
    )


def _build_chunk_sequences(chunked_df: DataFrame, chunk_ids_df: DataFrame) -> DataFrame:
    doc_cols = ["row", "doc_id", "text_hash", "text_sha256"]
    doc_slots_df = chunked_df.select(
        *doc_cols, posexplode_outer("slots").alias("position", "slot")
    )
    ordered_ids = sort_array(collect_list(struct("position", "identifier")))[
        "identifier"
    ]
    return (
        doc_slots_df.join(chunk_ids_df, "slot", "left")
        .groupBy(*doc_cols)
        .agg(array_compact(ordered_ids).alias("recipe"))
    )


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[Columns]:
    """Chunk documents and assign a slot (a provisional ID) to each distinct chunk in a block.

    A chunk's bytes are emitted only with the first document in the block that contains it.
    """
    next_slot = TaskContext.get().partitionId() << 36
    for block in blocks(batches, MERGED_BYTES):
        data, text_offsets = _collapse_whitespace(block["text"])
        boundaries = find_chunk_boundaries(data, text_offsets, chunk_bytes)
        slot_offsets = np.searchsorted(boundaries, text_offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        slots = chunks.indices.to_numpy().astype(np.int64) + next_slot
        new_slots, first_indices = np.unique(slots, return_index=True)
        new_chunks = pa.StructArray.from_arrays(
            [new_slots, chunks.dictionary], ["slot", "content"]
        )
        next_slot += len(new_slots)
        yield {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "text_sha256": [
                hashlib.sha256(data[start:end]).hexdigest()
                for start, end in pairwise(text_offsets)
            ],
            "slots": to_list_array(slots, slot_offsets),
            "new_chunks": to_list_array(
                new_chunks, np.searchsorted(first_indices, slot_offsets)
            ),
        }


def _collapse_whitespace(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = to_utf8_bytes(block)
    space_mask = is_space(data)
    after_space = np.concatenate([[False], space_mask])
    after_space[text_offsets] = False
    keep_mask = ~(space_mask & after_space[:-1])
    return np.where(space_mask, np.uint8(0x20), data)[keep_mask], sizes_to_offsets(
        row_sums(keep_mask, text_offsets, np.int64)
    )
