"""Tests for the language model: token counts, gradients, probability normalisation and held-out likelihood gain."""

import re
import string
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest

from adgauge.llm import language_model
from adgauge.llm.language_model import fit_language_model, score_texts
from adgauge.llm.log_bilinear import Layers, LogBilinear, Scorer, contrastive_gradient
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose


def tokens(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowercased), ""]


def make_random_network(num_symbols: int) -> LogBilinear:
    random = np.random.default_rng(1)
    network = LogBilinear.untrained(random.dirichlet(np.ones(num_symbols)), seed=0)
    return network._replace(parameters=random.normal(0, 0.3, len(network.parameters)))


def test_contrastive_gradient_matches_finite_differences():
    random = np.random.default_rng(2)
    parameters = make_random_network(7).parameters
    contexts, targets, noise = (
        random.integers(7, size=shape) for shape in [(12, 2), 12, (3, 5)]
    )

    def objective(params: np.ndarray) -> float:
        layers = Layers.of(params, 7)
        logits = (
            layers.embed(contexts) @ layers.mixing @ layers.target.T
            + layers.bias
            - np.log(5)
        )
        noise_logits = np.take_along_axis(logits, noise.repeat(4, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(12), targets]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (objective(parameters + step) - objective(parameters - step)) / 2e-6
        for step in steps
    ]
    assert contrastive_gradient(
        Layers.of(parameters, 7), contexts, targets, noise
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_symbol_probabilities_sum_to_one_for_every_context():
    trigrams = np.argwhere(np.ones((20, 20, 20)))
    probabilities = np.exp(
        Scorer(make_random_network(20)).log_probabilities(
            trigrams[:, :2], trigrams[:, 2]
        )
    )
    assert probabilities.reshape(400, 20).sum(axis=1) == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("shipped_words", [0, 1000])
def test_scores_match_per_token_reference(spark, monkeypatch, shipped_words):
    monkeypatch.setattr(language_model, "WORD_SYMBOLS", 8)
    monkeypatch.setattr(language_model, "PREFIX_SYMBOLS", 12)
    random = Random(3)
    training_texts = [prose(random, 80) for _ in range(40)] + ["É é " + "x" * 100, None]
    texts = [*training_texts[-5:], prose(random, 80), "THE unseen\tÉ"]
    model = fit_language_model(make_documents(spark, training_texts))
    counts = Counter(token for text in training_texts for token in tokens(text))
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    vocabulary = model.alphabet.words.to_pylist()
    prefixes = model.alphabet.prefixes.to_pylist()

    def get_symbol_id(token: str) -> int:
        word = token.encode()
        return (
            vocabulary.index(word)
            if word in vocabulary
            else len(vocabulary) + [*prefixes, word[:3]].index(word[:3])
        )

    smoothed_symbol_counts = Counter(
        range(len(vocabulary), len(vocabulary) + len(prefixes) + 1)
    )
    for token, count in counts.items():
        smoothed_symbol_counts[get_symbol_id(token)] += count + 1
    for row in score_texts(
        make_documents(spark, texts), model, shipped_words
    ).collect():
        doc_tokens = tokens(texts[row.doc_id])
        symbols = np.array([0, 0, *map(get_symbol_id, doc_tokens)])
        symbol_log_probs = Scorer(model.network).log_probabilities(
            np.column_stack([symbols[:-2], symbols[1:-1]]), symbols[2:]
        )
        within_symbol_score = sum(
            log10((counts[token] + 1) / smoothed_symbol_counts[get_symbol_id(token)])
            for token in doc_tokens
        )
        unigram_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in doc_tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(
            symbol_log_probs.sum() / np.log(10) + within_symbol_score, rel=1e-5
        )


def test_learns_word_order(spark):
    random = Random(4)

    def make_cyclic_sequence() -> list[str]:
        start = random.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(100)]

    model = fit_language_model(
        make_documents(spark, [" ".join(make_cyclic_sequence()) for _ in range(1500)])
    )
    held_out_tokens = make_cyclic_sequence()
    docs = make_documents(
        spark,
        [" ".join(held_out_tokens), " ".join(random.sample(held_out_tokens, 100))],
    )
    ordered, shuffled = score_texts(docs, model).orderBy("doc_id").collect()
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert ordered.score > ordered.base_score / 4


def test_handles_edge_case_rows(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    rows = score_texts(docs, fit_language_model(docs, epochs=1)).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len(tokens(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(row.n_known == row.n_tokens and -np.inf < row.score < 0 for row in rows)


def test_empty_tables(spark):
    model = fit_language_model(make_documents(spark, []))
    assert score_texts(make_documents(spark, []), model).count() == 0
    (row,) = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(3 * log10(0.5), abs=0.05)
