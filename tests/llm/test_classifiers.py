"""Tests for the quality and toxicity classifiers, evaluated on held-out texts."""

import tracemalloc
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adgauge.llm.labellers import LabelModel
from adgauge.llm.linear import SparseRows, bounded_sample, fit_logistic, sigmoid
from adgauge.llm.quality import drop_low_quality, fit_scorer, score_quality
from adgauge.llm.toxicity import fit_toxicity, score_toxicity
from adgauge.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    prose,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Fictional insults used only in these tests.
INSULTS = ["zorgface", "blixhead", "quarfling"]


def make_corrupted_text(random: Random) -> str:
    """Generate low-quality text using one of four randomly chosen corruptions."""
    tokens = words(random, random.randint(40, 200))
    all_caps = "!! ".join(tokens).upper()
    pipe_delimited = " | ".join(word for word in tokens if len(word) > 3)
    return random.choice(
        [all_caps, pipe_delimited, "### ".join(tokens), f"{tokens[0]} " * len(tokens)]
    )


def insulting(random: Random, count: int, ending: str = "") -> str:
    tokens = prose(random, count).split()
    for _ in range(max(2, count // 50)):
        tokens.insert(random.randrange(len(tokens)), random.choice(INSULTS) + ending)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def quality_weights(spark):
    random = Random(1)
    texts = [
        (
            make_corrupted_text(random)
            if doc_id % 6 == 0
            else prose(random, random.randint(20, 300))
        )
        for doc_id in range(600)
    ]
    return fit_scorer(make_documents(spark, texts), max_training_rows=400)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    random = Random(2)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(random, random.randint(30, 300))
        for doc_id in range(500)
    ]
    labels = create_local_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)], LABEL_SCHEMA
    )
    return fit_toxicity(make_documents(spark, texts), labels, max_training_rows=400)


def test_logistic_regression_recovers_weights_from_soft_labels():
    values = np.random.default_rng(1).normal(size=(300, 3))
    weights = np.array([2.0, -1.0, 0.5, 0.3])
    rows = SparseRows(
        np.tile(np.arange(3, dtype=np.int32), 300), values.ravel(), np.arange(0, 901, 3)
    )
    examples = pa.table(
        {**rows.to_arrow(), "target": sigmoid(values @ weights[:3] + weights[3])}
    )
    assert fit_logistic(
        examples, 3, 1e-6, default=sigmoid(weights[3])
    ) == pytest.approx(weights, abs=0.01)


def test_fit_peak_memory_is_below_training_data_size():
    values = np.random.default_rng(2).normal(size=(8000, 100))
    rows = SparseRows(
        np.tile(np.arange(100, dtype=np.int32), 8000),
        values.ravel(),
        np.arange(0, values.size + 1, 100),
    )
    examples = pa.table({**rows.to_arrow(), "target": sigmoid(values[:, 0])})
    tracemalloc.start()
    weights = fit_logistic(examples, 100, 1e-6, default=0.5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < examples.nbytes
    assert weights == pytest.approx([1] + [0] * 100, abs=0.01)


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    texts = [f"text {doc_id}" for doc_id in range(200)]
    first, second = (
        collect_multiset(
            bounded_sample(make_documents(spark, texts, num_partitions), 50), "doc_id"
        )
        for num_partitions in (1, 4)
    )
    assert first == second and first.total() == 50


def test_label_model_recovers_accuracies_without_ground_truth():
    random = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.8])
    true_labels = np.where(random.random(40_000) < 0.75, 1, -1)[:, None]
    votes = (
        true_labels
        * np.where(random.random((40_000, 5)) < accuracies, 1, -1)
        * (random.random((40_000, 5)) < 0.7)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.75, *accuracies], abs=0.015
    )
    prediction_accuracies = [
        ((margin >= 0) == (true_labels[:, 0] > 0)).mean()
        for margin in (model.posterior(votes) - 0.5, votes.sum(1))
    ]
    assert prediction_accuracies[0] > prediction_accuracies[1] + 0.01


def test_quality_rejects_corrupted_text_and_keeps_prose_on_held_out_data(
    spark, quality_weights
):
    random = Random(4)
    rows = [(0, make_corrupted_text(random)) for _ in range(100)] + [
        (1, prose(random, random.randint(10, 900))) for _ in range(100)
    ]
    scores = score_quality(make_documents(spark, rows), quality_weights)
    assert collect_multiset(scores, "doc_id", "kept") == {
        (0, False): 100,
        (1, True): 100,
    }


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark):
    random = Random(5)
    docs = make_documents(
        spark, [prose(random, random.randint(10, 200)) for _ in range(300)]
    )
    assert drop_low_quality(docs, fit_scorer(docs)).count() == 300


def test_quality_handles_edge_case_rows(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    weights = fit_scorer(docs)
    rejected_df = score_quality(docs, weights).filter("NOT kept")
    assert collect_multiset(rejected_df, "doc_id", "score") == {
        (1, 0.0): 1,
        (2, 0.0): 1,
        (3, 0.0): 1,
        (None, 0.0): 1,
    }
    filtered_df = drop_low_quality(docs, weights)
    assert filtered_df.columns == docs.columns
    assert collect_multiset(filtered_df, "doc_id", "score") == {
        (4, "score"): 3,
        (None, "score"): 1,
        (-5, "score"): 1,
        (6, "score"): 1,
    }


def test_quality_threshold_is_inclusive(spark, quality_weights):
    assert collect_multiset(
        score_quality(make_documents(spark, ["word"]), 0 * quality_weights),
        "score",
        "kept",
    ) == {(0.5, True): 1}


def test_detects_unseen_insult_variants_at_any_text_length(spark, toxicity_model):
    random = Random(6)
    sizes = [20, 100, 1000, 20_000] * 5
    rows = [(1, insulting(random, size, "ery").upper()) for size in sizes] + [
        (0, prose(random, n)) for n in sizes
    ]
    scores = score_toxicity(make_documents(spark, rows), toxicity_model)
    assert collect_multiset(scores, "doc_id", "predicted") == {(0, 0): 20, (1, 1): 20}


def test_learns_repeated_insult_from_two_positive_examples(spark):
    random = Random(8)
    texts = [
        f"{prose(random, 100)} {'zorgface ' * 4 * (doc_id < 2)}" for doc_id in range(12)
    ]
    labels = create_local_df(
        spark, [(doc_id, int(doc_id < 2)) for doc_id in range(12)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, texts), labels)
    held_out_df = make_documents(
        spark, [prose(random, 100), f"{'Zorgface! ' * 3}{prose(random, 100)}"]
    )
    assert collect_multiset(
        score_toxicity(held_out_df, model), "doc_id", "predicted"
    ) == {(0, 0): 1, (1, 1): 1}


def test_duplicates_of_long_toxic_text_do_not_displace_other_insult_features(spark):
    random = Random(9)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(random, random.randint(30, 300))
        for doc_id in range(500)
    ]
    # Build the long text from random letters so that nearly all of its n-grams are unique to it.
    long_text = " ".join(
        "".join(random.choices(ascii_lowercase, k=6)) for _ in range(2000)
    )
    texts += [f"{long_text} {INSULTS[0]}"] * 200
    labels = create_local_df(
        spark,
        [(doc_id, int(doc_id % 5 == 0 or doc_id >= 500)) for doc_id in range(700)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(make_documents(spark, texts), labels)
    held_out_rows = [
        (1, prose(random, 100) + f" {insult}" * 3)
        for insult in INSULTS
        for _ in range(10)
    ]
    held_out_rows += [(0, prose(random, 100)) for _ in range(30)]
    assert collect_multiset(
        score_toxicity(make_documents(spark, held_out_rows), model),
        "doc_id",
        "predicted",
    ) == {(0, 0): 30, (1, 1): 30}
    assert model.features(pa.array([long_text])).columns.max() > np.iinfo(np.int16).max


def test_detects_toxicity_at_end_of_long_text(spark, toxicity_model):
    text = prose(Random(7), 60_000)
    docs = make_documents(spark, [text, f"{text} {' '.join(INSULTS * 400)}"])
    assert collect_multiset(
        score_toxicity(docs, toxicity_model), "doc_id", "predicted"
    ) == {(0, 0): 1, (1, 1): 1}


def test_toxicity_handles_edge_case_rows(spark, toxicity_model):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    scores = score_toxicity(docs, toxicity_model)
    assert collect_multiset(scores, "doc_id", "predicted") == collect_multiset(
        docs.withColumn("zero", lit(0)), "doc_id", "zero"
    )
    labels = create_local_df(
        spark,
        [(1, 0), (2, None), (None, 1), (4, 0), (4, 1), (6, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(docs, labels.withColumn("text", lit("clash")))
    assert score_toxicity(docs, model).filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )
    labelled_df = docs.filter("text LIKE 'One repeated row%' OR doc_id = 6")
    assert collect_multiset(
        score_toxicity(labelled_df, model), "doc_id", "predicted"
    ) == {(4, 1): 2, (6, 0): 1}


def test_empty_tables(spark):
    empty_df = make_documents(spark, [])
    assert score_quality(empty_df, fit_scorer(empty_df)).count() == 0
    empty_model = fit_toxicity(empty_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(empty_df, empty_model).count() == 0
    assert collect_multiset(
        score_toxicity(make_documents(spark, [INSULTS[0]]), empty_model), "predicted"
    ) == {(0,): 1}
