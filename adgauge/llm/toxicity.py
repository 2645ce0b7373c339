"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Character n-grams detect inflected and obfuscated insults in any language. The ratios are computed
over all labelled documents, and a logistic regression on the scaled features then corrects naive
Bayes for overlapping n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, log

from adgauge.llm.documents import Columns, map_batches, map_texts, texts
from adgauge.llm.linear import (
    FEATURES_SCHEMA,
    SparseRows,
    bounded_sample,
    fit_logistic,
    compute_margins,
    sigmoid,
)
from adgauge.llm.text import blocks, sizes_to_offsets, offsets_to_row_ids
from adgauge.operators.skew import broadcast_if_small
from adgauge.sources.files import workspace

NGRAM_ORDERS = (4, 5, 6)
BUCKET_BITS = 21
NGRAM_BLOCK_BYTES = 1 << 18
# The 32-bit FNV prime, and 2^32 divided by the golden ratio.
ROLL = np.uint32(0x01000193)
SCATTER = np.uint32(0x9E3779B1)

MAX_TRAINING_ROWS = 20_000
# A ratio is used only if its G statistic exceeds the chi-squared critical value for p = 0.001.
MIN_EVIDENCE = 10.83
# Cap each n-gram's count per text so that one long text cannot dominate a ratio.
MAX_TERM_FREQUENCY = 5
SMOOTHING = 5.0
L2_PENALTY = 1.0
# Counts are normalized per thousand characters, after adding this many to each text's length.
LENGTH_SMOOTHING_CHARS = 200


class ToxicityModel(NamedTuple):
    """The hash ``buckets`` of the selected n-grams, their log-count ``ratios``, and the fitted ``weights``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray | None = None

    def features(self, block: pa.Array) -> SparseRows:
        """Compute sparse features for each text: ``log1p`` of each n-gram's density, times its log-count ratio."""
        bucket_to_column = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        row_ids, buckets = _hash_ngrams(block)
        columns = bucket_to_column[buckets]
        matched = np.flatnonzero(columns >= 0)
        counts = SparseRows.counting(row_ids[matched], columns[matched], len(block))
        lengths = (
            pc.utf8_length(block).to_numpy()[offsets_to_row_ids(counts.offsets)]
            + LENGTH_SMOOTHING_CHARS
        )
        return counts._replace(
            values=np.log1p(1000 * counts.values / lengths)
            * self.ratios[counts.columns]
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train the classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The ratios use all labelled documents, and the weights are fitted on at most ``max_training_rows``.
    Null labels and null ids are dropped, and a document with conflicting labels is treated as toxic.
    With no labelled documents, the model predicts harmless for every input.
    """
    doc_labels = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    with workspace(docs.sparkSession) as store:
        labelled = store(
            texts(docs).join(broadcast_if_small(store(doc_labels, "labels")), "doc_id"),
            "labelled",
        )
        counts = map_batches(
            labelled.select("text", "toxic"),
            _count_buckets,
            "bucket int, toxic bigint, harmless bigint",
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "harmless")]
        model = _log_count_ratios(
            store(counts.groupBy("bucket").agg(*sum_exprs), "ngrams")
        )

        sample = bounded_sample(labelled, max_training_rows).selectExpr(
            "text", "double(toxic) AS target"
        )
        examples = map_texts(
            sample,
            lambda block: model.features(block).to_arrow(),
            FEATURES_SCHEMA,
            NGRAM_BLOCK_BYTES,
        )
        return model._replace(
            weights=fit_logistic(
                examples.toArrow(), len(model.buckets), L2_PENALTY, default=0.0
            )
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the document's toxicity probability ``score``, and ``predicted`` (1 if ``score >= 0.5``).

    Null or empty texts are scored on the intercept only. Features are length-normalized, so length
    alone does not raise a score. Duplicate rows and null ids are scored as usual, empty input returns
    no rows, and extra columns are ignored.
    """

    def score_block(block: pa.Array) -> Columns:
        return {"score": sigmoid(compute_margins(model.features(block), model.weights))}

    scored = map_texts(texts(docs), score_block, "score double", NGRAM_BLOCK_BYTES)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _log_count_ratios(counts: DataFrame) -> ToxicityModel:
    """Compute log-count ratios for buckets that are significantly more frequent in toxic texts, sorted by bucket.

    Buckets associated with harmless texts are dropped, because polite words should not offset an insult.
    """
    n_toxic, n_harmless = (
        (total or 0) + 1
        for total in counts.agg(F.sum("toxic"), F.sum("harmless")).first()
    )
    scaled = {
        "toxic": col("toxic") * ((n_toxic + n_harmless) / n_toxic),
        "harmless": col("harmless") * ((n_toxic + n_harmless) / n_harmless),
    }
    bucket_total = col("toxic") + col("harmless")
    g_stat = 2 * sum(
        coalesce(col(name) * log(count / bucket_total), lit(0.0))
        for name, count in scaled.items()
    )
    ratio = log((scaled["toxic"] + SMOOTHING) / (scaled["harmless"] + SMOOTHING))
    bucket_stats = counts.select(
        "bucket", ratio.alias("ratio"), g_stat.alias("evidence")
    )
    significant = bucket_stats.filter(
        (col("evidence") > MIN_EVIDENCE) & (col("ratio") > 0)
    )
    table = significant.select("bucket", "ratio").toArrow().sort_by("bucket")
    return ToxicityModel(table["bucket"].to_numpy(), table["ratio"].to_numpy())


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count a partition's n-grams by bucket and label, capping each bucket at ``MAX_TERM_FREQUENCY`` per text."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for block in blocks(batches, NGRAM_BLOCK_BYTES):
        term_counts = SparseRows.counting(*_hash_ngrams(block["text"]), len(block))
        labels = block["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        flat_indices = (
            labels[offsets_to_row_ids(term_counts.offsets)] << BUCKET_BITS
            | term_counts.columns
        )
        np.add.at(
            counts.ravel(),
            flat_indices,
            np.minimum(term_counts.values, MAX_TERM_FREQUENCY),
        )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield {
        "bucket": seen_buckets,
        "toxic": counts[1, seen_buckets],
        "harmless": counts[0, seen_buckets],
    }


def _hash_ngrams(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's row index and hash bucket. Texts are lowercased and space-padded to mark word boundaries."""
    padded = [f" {text} " for text in pc.utf8_lower(block).to_pylist()]
    row_ids = offsets_to_row_ids(sizes_to_offsets(list(map(len, padded)))).astype(
        np.int16
    )
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    rolling_hashes = code_points
    ngram_row_ids = []
    buckets = []
    for order in range(2, max(NGRAM_ORDERS) + 1):
        rolling_hashes = rolling_hashes[:-1] * ROLL + code_points[order - 1 :]
        if order in NGRAM_ORDERS:
            within_text = row_ids[: len(rolling_hashes)] == row_ids[order - 1 :]
            ngram_row_ids.append(row_ids[order - 1 :][within_text])
            buckets.append(rolling_hashes[within_text] * SCATTER >> (32 - BUCKET_BITS))
    return np.concatenate(ngram_row_ids), np.concatenate(buckets)
