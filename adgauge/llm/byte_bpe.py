"""Encode text to token ids using a byte-level BPE tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adgauge.llm.merge_agenda import MergeRules
from adgauge.llm.segments import SegmentCache
from adgauge.llm.text import is_between, to_list_array, to_utf8_bytes

SEGMENTS_PER_CALL = 2000
# Short Latin or Cyrillic words, which the byte-level pre-tokenizer never splits.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]{1,40}$"
# ASCII ranges of punctuation that ends a word. The apostrophe is excluded.
PUNCTUATION_RANGES = (("!", "&"), ("(", "/"), (":", ";"), ("?", "?"))


class ByteBpe:
    """A faster equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` that returns the same ids.

    Each distinct word is encoded once: plain words with vectorized BPE merges, and everything else with
    ``tokenizers``. Unsupported tokenizer configurations fall back to encoding whole texts with the library.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._rules = None
        if _supports_fast_path(config := json.loads(tokenizer_json)):
            vocab = config["model"]["vocab"]
            merges = config["model"]["merges"]
            pairs = (
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in merges
            )
            self._rules = MergeRules(
                {
                    (vocab[a], vocab[b]): (vocab[a + b], rank)
                    for rank, (a, b) in enumerate(pairs)
                }
            )
            self._byte_ids = np.array(
                [vocab[character] for character in _byte_characters()]
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._rules is None:
            return self._ask_library(texts)
        data, offsets = to_utf8_bytes(texts)
        return self._cache.encode(data, offsets, _find_token_boundaries(data))

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(segments, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, offsets = to_utf8_bytes(segments.filter(is_plain))
        ids, offsets = self._rules.merge(self._byte_ids[data], offsets)
        encoded = pa.concat_arrays(
            [
                to_list_array(ids.astype(np.int32), offsets),
                self._ask_library(segments.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), SEGMENTS_PER_CALL):
            batch = texts.slice(start, SEGMENTS_PER_CALL).to_pylist()
            encodings = self._library.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer splits regardless of context.

    These are before the first space or newline of a whitespace run, between a letter and a character in
    ``PUNCTUATION_RANGES``, and between a single newline and a letter.
    """
    padded = np.pad(data, (2, 0))
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = data[:-1]
    following = data[1:]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_non_whitespace = (
        (last > 0x20) & (second_last != 0xC2) & (third_last - np.uint8(0xE1) > 2)
    )
    # Every character with lead byte C3 is a letter, except the multiplication and division signs.
    is_letter = is_between(last | 0x20, "a", "z") | (second_last == 0xC3) & (
        last | 0x20 != 0xB7
    )
    is_single_newline = (last == 0x0A) & is_between(second_last, "!", "~")
    return (
        is_non_whitespace & ((following == 0x20) | (following == 0x0A))
        | is_letter
        & np.logical_or.reduce(
            [is_between(following, *char_range) for char_range in PUNCTUATION_RANGES]
        )
        | is_single_newline
        & (is_between(following | 0x20, "a", "z") | (following == 0xC3))
    )


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: printable bytes map to Latin-1, and the rest to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(0x100))
    ]


def _supports_fast_path(config: dict) -> bool:
    """Check for byte-level BPE with no extra options, whose added tokens cannot be split or occur inside a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and model["vocab"].keys() >= set(_byte_characters())
        and all(
            re.fullmatch(r"<[|/]?\w+\|?>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
