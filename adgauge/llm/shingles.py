"""TF-IDF weights of word shingles, with document frequencies computed over the whole corpus.

A corpus has about as many shingles as words, too many to shuffle as rows, so they are packed into binary arrays:

1. Each block of documents sorts its distinct shingles and range-partitions them by hash across reducers
   ("counters"). A shingle is sent once per block, so even the most frequent is not a hot key.
2. Each counter sums document frequencies and responds to each block, omitting single-document shingles.
3. Each block builds one weighted vector per document from the responses.

A shingle unique to one document can never match, so vectors store only the sum of those private weights.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from adgauge.llm.documents import Columns, map_batches, text_hash, texts
from adgauge.llm.text import (
    BLOCK_ROWS,
    GOLDEN,
    Words,
    to_binary_array,
    blocks,
    to_list_array,
    mix_hash64,
    sizes_to_offsets,
    offsets_to_row_ids,
    positions_within_rows,
    runs,
)
from adgauge.operators.skew import get_shuffle_partitions

SHINGLED_BYTES = 2 << 20
TEXT_BYTES_PER_COUNTER = 3 << 20
# An entry packs a shingle hash in its high bits and a block-local row index, or MULTI_ROW_SENTINEL, in its low bits.
ROW_BITS = BLOCK_ROWS.bit_length()
MULTI_ROW_SENTINEL = np.uint64((1 << ROW_BITS) - 1)
# IDF smoothing: shingles in far less than this fraction of rows get similar weights. Otherwise duplicates would
# down-weight their own shingles, and look less similar as their number and the corpus size grow.
RARE_SHARE = 0.01

DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "words_digest": pa.binary(),
        "uses": pa.int64(),
    }
)
# ``counts`` is the term frequency, or the row count for a multi-row entry. ``frequencies`` is the global document frequency.
# Each block also emits a pass-through metadata message with its ``documents`` and the entries for each MULTI_ROW_SENTINEL.
MESSAGE_SCHEMA = pa.schema(
    {
        "counter": pa.int64(),
        "block": pa.int64(),
        "entries": pa.binary(),
        "counts": pa.binary(),
        "frequencies": pa.binary(),
        "documents": pa.list_(DOCUMENT_TYPE),
    }
)
VECTORS_SCHEMA = """doc_id bigint, text_hash bigint, words_digest binary,
    shingles binary, weights binary, shared double, private double"""


def build_tfidf_vectors(
    docs: DataFrame,
    width: int,
    postprocess: Callable[[pa.Table], pa.Table] = pa.table,
    schema: str = VECTORS_SCHEMA,
) -> DataFrame:
    """Build one TF-IDF vector per row from shingles of ``width`` lower-cased words.

    A shingle's weight is its term frequency times ``1 + ln((s + n_rows) / (s + document frequency))``,
    where the smoothing term ``s`` is ``1 + RARE_SHARE * n_rows``.
    ``shingles`` (sorted 52-bit hashes) and ``weights`` (doubles) are packed arrays of the shingles that
    also occur in other rows. ``shared`` is their total weight and ``private`` is the total for the rest.
    A text shorter than ``width`` words yields one shingle, and a text with no words yields none.

    ``postprocess`` converts each block's vectors to rows of ``schema`` before they leave the Python worker.
    """
    rows = texts(docs, text_hash())
    n_rows, n_bytes = rows.agg(count("*"), F.sum(octet_length("text"))).first()
    counters = max(
        get_shuffle_partitions(docs), (n_bytes or 0) // TEXT_BYTES_PER_COUNTER
    )
    emit_requests = partial(_emit_frequency_requests, width=width, counters=counters)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    requests = map_batches(
        rows.sortWithinPartitions("text_hash", "doc_id"), emit_requests, message_schema
    )
    responses = requests.groupBy("counter").applyInArrow(
        _count_document_frequencies, message_schema
    )
    return responses.groupBy("block").applyInArrow(
        lambda messages: postprocess(_compute_tfidf_weights(messages, n_rows)), schema
    )


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], width: int, counters: int
) -> Iterator[Columns]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(blocks(batches, SHINGLED_BYTES), first_block_id):
        words = Words.of(pc.utf8_lower(block["text"]))
        word_hashes = words.hashes()
        shingles, doc_offsets = _hash_shingles(word_hashes, words.offsets, width)
        entries, term_counts = np.unique(
            shingles << ROW_BITS | offsets_to_row_ids(doc_offsets).astype(np.uint64),
            return_counts=True,
        )
        run_offsets = runs(entries >> ROW_BITS)
        run_starts = run_offsets[:-1]
        doc_counts = np.diff(run_offsets)

        digests = [
            hashlib.sha256(word_hashes[start:end]).digest()[:16]
            for start, end in pairwise(words.offsets)
        ]
        fields = [
            block["doc_id"],
            block["text_hash"],
            pa.array(digests),
            np.diff(doc_offsets),
        ]
        is_multi_row = np.repeat(doc_counts > 1, doc_counts)
        metadata = _build_messages(
            [~block_id],
            [block_id],
            np.array([0, is_multi_row.sum()]),
            entries[is_multi_row],
            term_counts[is_multi_row],
        )
        yield {
            **metadata,
            "documents": to_list_array(
                pa.StructArray.from_arrays(fields, type=DOCUMENT_TYPE), [0, len(block)]
            ),
        }

        request_entries = np.where(
            doc_counts > 1,
            entries[run_starts] | MULTI_ROW_SENTINEL,
            entries[run_starts],
        )
        counter_ids = ((request_entries >> 32) * np.uint64(counters) >> 32).astype(
            np.int64
        )
        counter_offsets = runs(counter_ids)
        block_ids = np.full(len(counter_offsets) - 1, block_id)
        yield _build_messages(
            counter_ids[counter_offsets[:-1]],
            block_ids,
            counter_offsets,
            request_entries,
            np.where(doc_counts > 1, doc_counts, term_counts[run_starts]),
        )


def _count_document_frequencies(messages: pa.Table) -> pa.Table:
    if messages["documents"][0].is_valid:
        return messages
    entries = _unpack(messages["entries"], np.uint64)
    counts = _unpack(messages["counts"], np.int32)
    _, shingle_indices = np.unique(entries >> ROW_BITS, return_inverse=True)
    doc_counts = np.where(entries & MULTI_ROW_SENTINEL == MULTI_ROW_SENTINEL, counts, 1)
    doc_freqs = np.bincount(shingle_indices, doc_counts)[shingle_indices]
    shared_indices = np.flatnonzero(doc_freqs > 1)
    block_offsets = np.searchsorted(
        shared_indices,
        sizes_to_offsets(pc.binary_length(messages["entries"]).to_numpy() // 8),
    )
    responses = _build_messages(
        messages["counter"],
        messages["block"],
        block_offsets,
        entries[shared_indices],
        counts[shared_indices],
    )
    table = pa.table(
        {
            **responses,
            "frequencies": to_binary_array(doc_freqs[shared_indices], block_offsets),
        },
        MESSAGE_SCHEMA,
    )
    return table.filter(np.diff(block_offsets) > 0)


def _compute_tfidf_weights(messages: pa.Table, n_rows: int) -> pa.Table:
    metadata, responses = (
        messages.filter(predicate(messages["documents"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    documents = metadata["documents"][0].values
    entries = _unpack(responses["entries"], np.uint64)
    term_counts = _unpack(responses["counts"], np.int32)
    doc_freqs = _unpack(responses["frequencies"], np.float64)

    multi_row_entries = _unpack(metadata["entries"], np.uint64)
    sort_order = np.argsort(entries)
    is_single_row = entries & MULTI_ROW_SENTINEL != MULTI_ROW_SENTINEL
    response_indices = sort_order[
        np.searchsorted(entries[sort_order], multi_row_entries | MULTI_ROW_SENTINEL)
    ]
    entries = np.concatenate([entries[is_single_row], multi_row_entries])
    term_counts = np.concatenate(
        [term_counts[is_single_row], _unpack(metadata["counts"], np.int32)]
    )
    weights = term_counts * _compute_idf(
        np.concatenate([doc_freqs[is_single_row], doc_freqs[response_indices]]), n_rows
    )

    doc_indices = (entries & MULTI_ROW_SENTINEL).astype(np.int64)
    shingles = entries >> ROW_BITS
    sort_order = np.argsort(entries << (64 - ROW_BITS) | shingles)
    doc_offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=len(documents)))
    private_counts = documents.field("uses").to_numpy() - np.bincount(
        doc_indices, term_counts, len(documents)
    )
    return pa.table(
        {
            **{
                name: documents.field(name)
                for name in ("doc_id", "text_hash", "words_digest")
            },
            "shingles": to_binary_array(shingles[sort_order], doc_offsets),
            "weights": to_binary_array(weights[sort_order], doc_offsets),
            "shared": np.bincount(doc_indices, weights, len(documents)).astype(
                np.float64
            ),
            "private": private_counts * _compute_idf(1, n_rows),
        }
    )


def _compute_idf(doc_freq: np.ndarray | int, n_rows: int) -> np.ndarray:
    smoothing = 1 + RARE_SHARE * n_rows
    return 1 + np.log((smoothing + n_rows) / (smoothing + doc_freq))


def _hash_shingles(
    word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    n_words = np.diff(word_offsets)
    doc_offsets = sizes_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    doc_indices = offsets_to_row_ids(doc_offsets)
    start = word_offsets[doc_indices] + positions_within_rows(doc_offsets)
    end = word_offsets[doc_indices + 1]
    shingles = np.zeros(len(start), np.uint64)
    for step in range(width):
        shingles = shingles * np.uint64(GOLDEN) + word_hashes.take(
            start + step, mode="clip"
        ) * (start + step < end)
    return mix_hash64(shingles), doc_offsets


def _build_messages(
    counters: Sequence[int],
    block_ids: Sequence[int],
    offsets: np.ndarray,
    entries: np.ndarray,
    counts: np.ndarray,
) -> Columns:
    return {
        "counter": counters,
        "block": block_ids,
        "entries": to_binary_array(entries, offsets),
        "counts": to_binary_array(counts.astype(np.int32), offsets),
        "frequencies": [None] * len(block_ids),
        "documents": [None] * len(block_ids),
    }


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
