"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from math import log
from random import Random

import numpy as np
import pytest

from adgauge.llm import shingles
from adgauge.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from adgauge.llm.weighted_minhash import WeightedMinHash
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    reference_components,
    make_documents,
    words,
)


def compute_tf_idf(texts: list[str]) -> list[Counter]:
    tokenized = [text.lower().split() for text in texts]
    term_freqs = [
        Counter(
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        )
        for tokens in tokenized
    ]
    doc_freqs = Counter(shingle for counts in term_freqs for shingle in counts)
    smoothing = 1 + len(texts) / 100
    idf = {
        shingle: 1 + log((smoothing + len(texts)) / (smoothing + count))
        for shingle, count in doc_freqs.items()
    }
    return [
        Counter({shingle: count * idf[shingle] for shingle, count in counts.items()})
        for counts in term_freqs
    ]


def make_near_duplicate_texts(random: Random) -> list[str]:
    """Generate texts by randomly editing earlier ones, so that similarities fall on both sides of the threshold."""
    texts = [words(random, size) for size in (3, 40, 90, 150, 300)] + [
        words(random, 20) * 4
    ]
    for _ in range(200):
        edited = list(random.choice(texts))
        for _ in range(random.randint(0, 3)):
            edited[random.randrange(len(edited))] = words(random, 1)[0]
        texts.append(edited)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("size", [5, 1500])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(size):
    random = np.random.default_rng(1)
    elements = np.arange(size, dtype=np.uint64)
    left, right = random.exponential(5, (2, size))
    right[0] = 0
    sampler = WeightedMinHash(bands=1000, rows=4)
    collisions = sampler.samples(elements, left) == sampler.samples(
        elements[:0:-1], right[:0:-1]
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


def test_tfidf_weights_include_all_rows_across_blocks_and_counters(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLED_BYTES", 5000)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_COUNTER", 9000)
    texts = [*make_near_duplicate_texts(Random(2)), ""]
    expected = compute_tf_idf(texts)
    doc_freqs = Counter(shingle for vector in expected for shingle in vector)
    rows = shingles.build_tfidf_vectors(make_documents(spark, texts), 5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        shared_weights = sorted(
            weight
            for shingle, weight in expected[row.doc_id].items()
            if doc_freqs[shingle] > 1
        )
        assert sorted(np.frombuffer(row.weights)) == pytest.approx(shared_weights)
        assert (row.shared, row.shared + row.private) == pytest.approx(
            (sum(shared_weights), expected[row.doc_id].total())
        )


@pytest.mark.parametrize(
    "settings", [{}, {"bands": 12, "rows": 1, "tile_bytes": 20_000}]
)
def test_clusters_match_brute_force(spark, settings):
    texts = make_near_duplicate_texts(Random(3))
    pairs = combinations(enumerate(compute_tf_idf(texts)), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left & right).total() >= 0.8 * (left | right).total()
    ]
    expected = reference_components(len(texts), edges)
    assert 10 < len(set(expected)) < len(set(texts)) - 10
    result = (
        find_near_duplicates(make_documents(spark, texts), **settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in result] == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in result)
    assert all(row.class_size == expected.count(row.class_id) for row in result)


def test_clusters_large_near_duplicate_group_but_not_shared_boilerplate(spark):
    random = Random(4)
    original = " ".join(words(random, 300))
    boilerplate = " ".join(words(random, 150))
    near_duplicates = [f"{original} copy{i}" for i in range(1500)]
    boilerplate_texts = [
        f"{boilerplate} {' '.join(words(random, 12))}" for _ in range(300)
    ]
    result = find_near_duplicates(
        make_documents(spark, near_duplicates + boilerplate_texts)
    )
    assert collect_multiset(result, "class_size", "kept") == {
        (1500, True): 1,
        (1500, False): 1499,
        (1, True): 300,
    }


def test_handles_edge_case_rows(spark):
    half_reversed = LONG_TEXT[:2_000_000] + LONG_TEXT[:2_000_000:-1]
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, f"Edited. {LONG_TEXT}"),
            (8, half_reversed),
            (9, "a TEXT\twithout an id."),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (1,): 1,
        (4,): 2,
        (-5,): 1,
        (6,): 1,
        (8,): 1,
        (9,): 1,
    }


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_table_and_null_text(spark, texts):
    assert find_near_duplicates(make_documents(spark, texts)).filter(
        "kept"
    ).count() == len(texts)
