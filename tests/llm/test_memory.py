"""Tests that per-task memory usage does not grow with partition size."""

import re

import pytest
from pyspark.sql.functions import col, rpad

import corpus_pipeline
from adgauge.llm import documents, exact_dedup, packing, quality, shingles
from adgauge.llm.text import BLOCK_BYTES, blocks
from adgauge.sources.files import materialize
from tests.plans import get_physical_plan

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_READERS = {
    "exact_dedup": exact_dedup,
    "minhash_near_dedup": shingles,
    "best_fit_packing": packing,
}
ONE_PASS = [40, 10]


@pytest.fixture
def docs(spark, configure):
    """Return one partition of 50 texts of 100 kB each, with the session configured to fit them in one Arrow batch."""
    configure(BATCH_SETTING, "64m")
    text = rpad(col("id").cast("string"), 100_000, " some words")
    return spark.range(50, numPartitions=1).select(
        col("id").alias("doc_id"), text.alias("text")
    )


@pytest.fixture
def watch(monkeypatch, tmp_path):
    """Provide a function that patches a module and returns a getter for the row count of each batch its workers receive."""
    log_path = tmp_path / "batches"

    def iter_blocks_with_logging(batches, max_bytes=BLOCK_BYTES):
        for batch in batches:
            with log_path.open("a") as log_file:
                print(len(batch), file=log_file)
            yield from blocks([batch], max_bytes)

    def patch_module(module):
        monkeypatch.setattr(module, "blocks", iter_blocks_with_logging)
        return lambda: [int(size) for size in log_path.read_text().split()]

    return patch_module


@pytest.mark.parametrize("stage", TEXT_READERS)
def test_python_workers_receive_full_partition_in_small_batches(
    spark, docs, watch, stage
):
    get_batch_sizes = watch(TEXT_READERS[stage])
    dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert get_batch_sizes() == ONE_PASS and spark.conf.get(BATCH_SETTING) == "64m"


def test_votes_and_training_sample_are_read_in_small_batches(spark, docs, watch):
    get_batch_sizes = watch(documents)
    quality.fit_scorer(docs)
    assert get_batch_sizes() == 2 * ONE_PASS and spark.conf.get(BATCH_SETTING) == "64m"


def test_quality_stage_scores_in_small_batches_when_materialized_by_caller(
    spark, docs, watch
):
    get_batch_sizes = watch(quality)
    materialize(corpus_pipeline.filter_quality(spark, docs, ""), "kept")
    assert get_batch_sizes() == ONE_PASS


def test_ranking_window_input_excludes_token_ids(spark):
    pieces = spark.range(100).selectExpr(
        "id", "id % 8 + 1 AS length", "CAST(CAST(id AS string) AS binary) AS ids"
    )
    packed = packing.pack_pieces(pieces, 8)
    window_inputs = re.findall(
        r"\) Window\nInput \[\d+\]: (.*)", get_physical_plan(packed, "formatted")
    )
    assert window_inputs and not re.search(r"\b(piece|ids)#", " ".join(window_inputs))
    assert sorted(packed.select(*pieces.columns).collect()) == pieces.collect()
