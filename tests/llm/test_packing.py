"""Tests that sequence packing preserves every token and that its searches match brute force."""

from collections import Counter
from itertools import product
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from adgauge.llm.bin_slack import find_best_fit_subset, minimum_slack_patterns
from adgauge.llm.byte_bpe import ByteBpe
from adgauge.llm.packing import pack_pieces, build_sequences, tokenize_and_split
from adgauge.llm.queries import PACKING_TOKENIZER
from adgauge.llm.segments import resolve_tokenizer_path
from adgauge.session import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_documents, prose

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x85",
    "a",
    "é",
    "'s",
    ".",
    ",",
    "7",
    "<|endoftext|>",
    "…",
]
FRAGMENTS += [
    "×",
    "÷",
    "ÿ",
    "Я",
    "!",
    "#",
    "'",
    "|",
    "\t",
    "\r",
    "\x1c",
    "international",
    "z" * 60,
]
COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=6)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def by_word(library):
    return ByteBpe(library.to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example([""])
@example(["a"])
def test_per_word_encoding_matches_full_text_encoding(by_word, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert by_word.encode(pa.array(texts)).to_pylist() == expected


def test_falls_back_to_full_text_encoding_for_cross_word_normalizer(library):
    strip_tokenizer = Tokenizer.from_str(library.to_str())
    strip_tokenizer.normalizer = normalizers.Strip()
    assert ByteBpe(strip_tokenizer.to_str()).encode(
        pa.array([" a b "])
    ).to_pylist() == [library.encode("a b").ids]


@settings(deadline=None)
@given(COUNTS, st.integers(0, 70))
def test_best_fit_subset_matches_brute_force(counts, capacity):
    subset_sums = {
        np.dot(list(counts), multiplicities)
        for multiplicities in product(*(range(count + 1) for count in counts.values()))
    }
    subset = find_best_fit_subset(counts, capacity)
    assert sum(subset) == max(total for total in subset_sums if total <= capacity)
    assert Counter(subset) <= Counter(counts)


@settings(deadline=None)
@given(COUNTS, st.sampled_from([1, 10**9]))
def test_patterns_pack_every_item_exactly_once(counts, scale_factor):
    counts = {length: count * scale_factor for length, count in counts.items()}
    packed_counts = Counter()
    for lengths, num_bins in minimum_slack_patterns(counts, 30):
        assert sum(lengths) <= 30
        packed_counts.update(
            {length: lengths.count(length) * num_bins for length in lengths}
        )
    assert packed_counts == counts


def test_minimum_slack_fills_two_bins_where_best_fit_decreasing_needs_three():
    assert (
        sum(
            num_bins
            for _, num_bins in minimum_slack_patterns(Counter([4, 4, 3, 3, 3, 3]), 10)
        )
        == 2
    )


def test_packing_preserves_all_tokens_with_near_optimal_bin_count(spark, path, library):
    random = Random(1)
    texts = [prose(random, 200)[: random.randint(0, 400)] for _ in range(400)] + [
        "a" + " a" * 62,
        "a" + " a" * 63,
    ]
    packed = pack_pieces(
        tokenize_and_split(make_documents(spark, texts), path, 64, end_id=2), 64
    )
    pieces = packed.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(packed).collect()
    }

    reconstructed = [[] for _ in texts]
    for row in pieces:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == [[*library.encode(text).ids, 2] for text in texts]
    assert len(pieces) == sum(ceil(len(ids) / 64) for ids in reconstructed)
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) == sum(map(len, reconstructed))
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.01 * sum(map(len, reconstructed)) / 64 + 1
    )


def test_handles_edge_case_rows(spark, path, by_word):
    packed = pack_pieces(
        tokenize_and_split(make_documents(spark, EDGE_CASE_ROWS), path, 1024, end_id=2),
        1024,
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(by_word.encode(pa.array([text or ""]))[0]) + 1
    assert dict(packed.groupBy("doc_id").sum("length").collect()) == expected
    assert set(collect_multiset(packed, "sequence_id", "offset").values()) == {1}


def test_preserves_extra_columns_and_assigns_contiguous_ids_under_length_skew(spark):
    pieces = spark.range(3000).selectExpr(
        "5L AS length", "id AS row", "'r' AS rank", "'x' AS offset", "1 AS piece"
    )
    packed = pack_pieces(pieces, 10)
    assert packed.columns == ["length", "row", "rank", "piece", "sequence_id", "offset"]
    assert collect_multiset(packed, "sequence_id", "offset", "rank") == dict.fromkeys(
        product(range(1500), (0, 5), "r"), 1
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_local_df(spark, [(length,)], "length bigint"), 10)


def test_empty_table(spark, path):
    assert (
        build_sequences(
            pack_pieces(
                tokenize_and_split(make_documents(spark, []), path, 8, end_id=2), 8
            )
        ).count()
        == 0
    )
