"""A quality classifier that needs no hand-made labels.

Heuristic labellers vote on every document. Their accuracies are estimated from how they agree over the
whole corpus, and the resulting probabilities train a linear scorer on hashed words and word shapes. The
scorer also judges the documents on which the labellers abstain or disagree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from adgauge.llm.documents import Columns, map_texts, limit_arrow_batch_size, texts
from adgauge.llm.labellers import LABELLING_FUNCTIONS, LabelModel, WordTraits
from adgauge.llm.linear import (
    FEATURES_SCHEMA,
    SparseRows,
    bounded_sample,
    fit_logistic,
    sigmoid,
)
from adgauge.llm.text import (
    GOLDEN,
    blocks,
    to_list_array,
    offsets_to_row_ids,
    to_ragged_array,
    row_sums,
)

FEATURE_BITS = 16
MAX_TRAINING_ROWS = 5000
L2_PENALTY = 0.02
# Features are averaged as if each text had this many more, blank words, so short ones lean on the intercept.
LENGTH_SMOOTHING_WORDS = 10


def fit_label_model(docs: DataFrame) -> LabelModel:
    """Estimate the labellers' accuracies from all documents. Only a count per pattern of votes is collected."""

    def vote(block: pa.Array) -> Columns:
        votes = WordTraits.of(block).votes()
        return {
            "votes": to_list_array(
                votes.ravel(), np.arange(0, votes.size + 1, len(LABELLING_FUNCTIONS))
            )
        }

    voted = map_texts(texts(docs).select("text"), vote, "votes array<tinyint>")
    with limit_arrow_batch_size(docs.sparkSession):
        patterns = voted.groupBy("votes").count().toArrow()
    return LabelModel.fit(
        to_ragged_array(patterns["votes"])[0].reshape(-1, len(LABELLING_FUNCTIONS)),
        patterns["count"].to_numpy(),
    )


def fit_scorer(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> np.ndarray:
    """The scorer's weights, trained on the posterior labels of at most ``max_training_rows`` documents."""
    label_model = fit_label_model(docs)

    def examples(block: pa.Array) -> Columns:
        traits = WordTraits.of(block)
        features = _hash_features(traits)
        counts = SparseRows.counting(
            np.tile(offsets_to_row_ids(traits.offsets), len(features)),
            features.ravel(),
            len(block),
        )
        shares = counts._replace(
            values=counts.values
            / _smoothed_length(traits)[offsets_to_row_ids(counts.offsets)]
        )
        return {**shares.to_arrow(), "target": label_model.posterior(traits.votes())}

    sample = bounded_sample(texts(docs), max_training_rows).select("text")
    with limit_arrow_batch_size(docs.sparkSession):
        table = map_texts(
            sample, examples, f"{FEATURES_SCHEMA}, target double"
        ).toArrow()
    return fit_logistic(table, 1 << FEATURE_BITS, L2_PENALTY, default=1.0)


def score_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """``doc_id``, the probability ``score`` that the text is good, and whether it is ``kept``, for every row.

    A score equal to ``threshold`` is kept. A null, empty or blank text scores 0. The score is a mean
    over all words, so length alone never rejects a text, and repeated rows score alike. An empty
    table gives no rows; other columns are ignored.
    """
    scored = texts(docs).select("doc_id", _score_column(weights).alias("score"))
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """The rows that ``score_quality`` keeps, with all their columns and without a shuffle."""
    return docs.filter(_score_column(weights) >= threshold)


def _score_column(weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        parts = blocks([pa.record_batch({"text": batch})])
        return pa.array(
            np.concatenate([_score_block(block["text"], weights) for block in parts])
        )

    return score(coalesce("text", lit("")))


def _score_block(block: pa.Array, weights: np.ndarray) -> np.ndarray:
    traits = WordTraits.of(block)
    total = row_sums(weights[_hash_features(traits)].sum(axis=0), traits.offsets)
    return sigmoid(total / _smoothed_length(traits) + weights[-1]) * (
        np.diff(traits.offsets) > 0
    )


def _hash_features(traits: WordTraits) -> np.ndarray:
    """Three hashed features per word: itself, its shape, and its shape after the previous word's."""
    keys = np.stack(
        [
            traits.hashes,
            traits.shapes,
            (traits.previous_shapes() + 1) << 32 | traits.shapes,
        ]
    )
    return (keys * np.uint64(GOLDEN) >> (64 - FEATURE_BITS)).astype(np.int64)


def _smoothed_length(traits: WordTraits) -> np.ndarray:
    return np.diff(traits.offsets) + LENGTH_SMOOTHING_WORDS
