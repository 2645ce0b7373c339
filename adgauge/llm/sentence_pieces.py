"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Texts are split between characters that are never adjacent in any piece, and BPE merges are applied in
priority order once per distinct segment. In every Arrow batch, newly encoded segments are validated
against the ``sentencepiece`` library, so a non-BPE vocabulary fails instead of producing wrong ids.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from adgauge.llm.documents import Columns, map_batches, map_texts, texts
from adgauge.llm.merge_agenda import MergeRules
from adgauge.llm.segments import ENCODE_BLOCK_BYTES, SegmentCache
from adgauge.llm.text import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_ragged_array,
    to_utf8_bytes,
)

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"
# Protobuf fields that override a model's normaliser when appended: no character map, no added or removed spaces.
NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
SEGMENTS_PER_STEP = 10_000
ROWS_PER_DECODE = 500


def encode(
    docs: DataFrame,
    model_path: str | Path,
    add_begin: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the untruncated token ``ids`` of each text, matching the ``sentencepiece`` library.

    Null or empty text yields only the requested BOS and EOS ids. Every row is encoded, including
    duplicates and rows with a null id. Empty input returns no rows; other columns are ignored.
    """
    codec = PieceCodec(Path(model_path).read_bytes())

    def encode_block(block: pa.Array) -> Columns:
        return {"ids": codec.encode(block, add_begin, add_end)}

    return map_texts(texts(docs), encode_block, "ids array<int>", ENCODE_BLOCK_BYTES)


def decode(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, matching the ``sentencepiece`` library.

    Null token ids are skipped and a null array decodes to an empty string. An out-of-range id fails the job.
    """
    codec = PieceCodec(Path(model_path).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_DECODE):
                rows = batch.slice(start, ROWS_PER_DECODE)
                yield {"doc_id": rows["doc_id"], "text": codec.decode(rows["ids"])}

    ids = array_compact("ids").cast("array<int>").alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("bigint"), ids),
        decode_batches,
        "doc_id bigint, text string",
    )


def round_trip(
    docs: DataFrame,
    model_path: str | Path,
    add_begin: bool = False,
    add_end: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, returning the ``encode`` columns plus the ``decoded`` text a model would see."""
    codec = PieceCodec(Path(model_path).read_bytes())

    def round_trip_block(block: pa.Array) -> Columns:
        ids = codec.encode(block, add_begin, add_end)
        return {"ids": ids, "decoded": codec.decode(ids)}

    return map_texts(
        texts(docs),
        round_trip_block,
        "ids array<int>, decoded string",
        ENCODE_BLOCK_BYTES,
    )


class PieceCodec:
    """SentencePiece codec for Arrow arrays. Lookup tables are built once and shipped in the task closure.

    During BPE merging, a symbol is either a piece id or, for an out-of-vocabulary character, the
    vocabulary size plus its code point.

    Raises:
        ValueError: The vocabulary has no byte fallback.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._model = model_proto
        processor = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = list(range(processor.get_piece_size()))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        )
        self._is_byte = np.array(processor.is_byte(piece_ids))
        self._is_control = np.array(processor.is_control(piece_ids))
        if not self._is_byte[self._byte_ids].all():
            raise ValueError("the vocabulary needs a piece for each byte")

        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(piece_ids)
        ]
        is_normal = ~(
            self._is_byte | self._is_control | processor.is_unknown(piece_ids)
        )
        piece_to_id = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        self._size = len(piece_ids)
        self._rules = _build_merge_rules(piece_to_id, processor.get_score(piece_ids))
        self._characters = pd.Series(
            {
                ord(piece): piece_id
                for piece, piece_id in piece_to_id.items()
                if len(piece) == 1
            }
        )
        self._separable = _separable_bytes([piece.encode() for piece in piece_to_id])

        surfaces = [
            b"" if is_control else piece.encode()
            for piece, is_control in zip(pieces, self._is_control)
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for value, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([value])
        # The first piece of a text uses a second copy of the table, with the dummy prefix space stripped.
        dummy_prefix = b" " * processor.normalize("a").startswith(SPACE_MARK)
        initial_surfaces = [
            surface.removeprefix(dummy_prefix) if normal else surface
            for surface, normal in zip(surfaces, is_normal)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces)
        self._keeps_spaces = processor.normalize("a  ").endswith(SPACE_MARK)

    def encode(
        self, block: pa.Array, add_begin: bool = False, add_end: bool = False
    ) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            text.replace(SPACE_MARK, " ")
            for text in self._library.normalize(block.to_pylist())
        ]
        data, byte_offsets = to_utf8_bytes(pa.array(normalised, pa.string()))
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        ids, offsets = to_ragged_array(
            self._cache.encode(data, byte_offsets, self._separable[byte_pairs])
        )
        offset_shifts = np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self._library.bos_id())
            offsets = offsets + offset_shifts
        if add_end:
            ids = np.insert(ids, offsets[1:], self._library.eos_id())
            offsets = offsets + offset_shifts
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Invalid byte sequences, which ``encode`` never produces, fall back to the library."""
        ids, offsets = to_ragged_array(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError("an id lies outside the vocabulary")
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[first_positions[first_positions < offsets[1:]]] += self._size
        data, byte_offsets = to_utf8_bytes(self._surfaces.take(surface_indices))
        decoded = [
            text.decode(errors="replace")
            for text in to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]

        control_before_byte = np.flatnonzero(
            self._is_control[ids[:-1]] & self._is_byte[ids[1:]]
        )
        fallback_rows = {
            row
            for row, text in enumerate(decoded)
            if "\ufffd" in text or not self._keeps_spaces
        }
        for row in fallback_rows.union(
            np.searchsorted(offsets, control_before_byte, "right") - 1
        ):
            decoded[row] = self._library.decode(
                ids[offsets[row] : offsets[row + 1]].tolist()
            )
        return pa.array(decoded, pa.string())

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _segment_library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + NO_NORMALISATION)

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(segments), SEGMENTS_PER_STEP):
            batch = segments.slice(start, SEGMENTS_PER_STEP).to_pylist()
            merged = self._rules.merge(
                self._symbols("".join(batch)), sizes_to_offsets(list(map(len, batch)))
            )
            chunks.append(self._spell_out(*merged))
            expected = self._segment_library.encode(batch, num_threads=1)
            if not chunks[-1].equals(pa.array(expected, chunks[0].type)):
                raise ValueError(
                    "merging by score does not give the library's ids; is this a BPE vocabulary?"
                )
        return pa.concat_arrays(chunks)

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        char_indices = self._characters.index.get_indexer(code_points)
        return np.where(
            char_indices >= 0,
            self._characters.to_numpy()[char_indices],
            self._size + code_points,
        )

    def _spell_out(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback, replacing each out-of-vocabulary character with its UTF-8 byte pieces."""
        is_oov = symbols >= self._size
        oov_bytes = [
            chr(code_point).encode()
            for code_point in (symbols[is_oov] - self._size).tolist()
        ]
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_oov] = list(map(len, oov_bytes))
        ids = np.repeat(symbols, sizes).astype(np.int32)
        ids[np.repeat(is_oov, sizes)] = self._byte_ids[
            np.fromiter(chain(*oov_bytes), np.uint8)
        ]
        return to_list_array(ids, sizes_to_offsets(sizes)[offsets])


def _build_merge_rules(
    piece_to_id: Mapping[str, int], scores: Sequence[float]
) -> MergeRules:
    """Build a merge rule for every symbol pair that concatenates to a piece, ranked by descending piece score."""

    def to_symbol(text: str) -> int | None:
        return piece_to_id.get(
            text, len(scores) + ord(text) if len(text) == 1 else None
        )

    ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
    pair_to_id = {
        (to_symbol(piece[:split]), to_symbol(piece[split:])): piece_to_id[piece]
        for piece in piece_to_id
        for split in range(1, len(piece))
    }
    return MergeRules(
        {
            pair: (piece_id, ranks[piece_id])
            for pair, piece_id in pair_to_id.items()
            if None not in pair
        }
    )


def _separable_bytes(pieces: list[bytes]) -> np.ndarray:
    """Build a mask indexed by 16-bit byte pair: true if the second byte starts a character and no piece contains the pair."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for first, second in {pair for piece in pieces for pair in zip(piece, piece[1:])}:
        separable[first, second] = False
    return separable.ravel()
