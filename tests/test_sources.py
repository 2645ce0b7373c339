"""Test read/write round trips for files, tables and databases."""

from datetime import UTC, datetime
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.functions import col

from adgauge import recommend
from adgauge.session import create_local_df
from adgauge.sources import files, snapshots
from adgauge.sources.csv_files import read_csv, write_csv
from adgauge.sources.tables import read_table
from tests.awkward import CODES, RUN_IDS, TITLES
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, day, make_df, table, values


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key int, value string")


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    texts = [
        None,
        *TITLES,
        *CODES,
        '"',
        '""',
        '"\\"',
        ",",
        "\n\n",
        "a\rb",
        "﻿mark",
        "nul\0byte",
    ]
    timestamp = datetime(2026, 3, 29, 2, 30, 0, 123456)
    rows = [
        (text, row_id, timestamp, timestamp.replace(tzinfo=UTC), text)
        for row_id, text in enumerate(texts)
    ]
    df = create_local_df(
        spark,
        rows,
        "first string, id int, local timestamp_ntz, instant timestamp, last string",
    )
    for _ in range(2):
        write_csv(df, str(tmp_path))
        assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "hand.csv").write_bytes(b"sku,cr1,name\r\n1,0.5,a\r\n2,,b\r\n")
    inferred_df = read_csv(spark, str(tmp_path), line_separator=None)
    assert values(inferred_df, "sku", "cr1", "name") == [(1, 0.5, "a"), (2, None, "b")]


def test_write_parquet_does_not_overwrite_directory_with_unrelated_files(
    pairs, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_parquet(pairs((1, "a")), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (files.new_scratch_path(spark, "x") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "x"
        )


def test_read_table_supports_partitioned_parquet(spark, awkward_dir, tmp_path):
    ads_df = read_table(spark, awkward_dir, "ad_stats")
    ads_df.write.partitionBy("date_period").parquet(f"{tmp_path}/ad_stats.parquet")
    assert_same_rows(read_table(spark, str(tmp_path), "ad_stats"), ads_df)


def test_workspace_is_deleted_on_context_exit(spark, pairs):
    with files.workspace(spark) as store:
        output_dir = store(pairs((1, "a")), "step").inputFiles()[0].rpartition("/")[0]
        assert files.is_complete(spark, output_dir)
    assert not files.list_names(spark, output_dir)


def test_archive_round_trips_reserved_and_overlong_run_ids(spark, tmp_path):
    run_ids = [
        "__HIVE_DEFAULT_PARTITION__",
        "a._COPYING_",
        "plain",
        "x" * 250,
        "x" * 251,
    ]
    uploads_df = table(
        spark, "result_uploads", *({"run_id": run_id} for run_id in run_ids)
    )
    assert (
        values(
            snapshots.summarize_archive(
                snapshots.archive_runs(uploads_df, str(tmp_path))
            ),
            "folder",
        )
        == run_ids
    )
    assert all(
        (tmp_path / f"run={snapshots.to_partition_value(run_id)}").is_dir()
        for run_id in run_ids
    )


def test_sanitize_run_id_prevents_path_traversal(spark):
    assert (
        snapshots.sanitize_run_id("by hand 2026-02-02T09:00:00+00:00")
        == "by_hand_2026-02-02T09_00_00_00_00"
    )
    assert [snapshots.sanitize_run_id(run_id) for run_id in ("", "..", "../x")] == [
        "local",
        "local",
        ".._x",
    ]
    df = make_df(spark, *({"id": run_id} for run_id in RUN_IDS)).withColumn(
        "f", snapshots.sanitize_run_id_column(col("id"))
    )
    assert all(
        snapshots.sanitize_run_id(run_id) == sanitized_id
        for run_id, sanitized_id in df.collect()
    )


def test_rearchiving_run_overwrites_only_its_partition(spark, tmp_path):
    snapshots.archive_runs(
        table(spark, "result_uploads", *({"run_id": run_id} for run_id in "aab")),
        str(tmp_path),
    )
    archive_df = snapshots.archive_runs(
        table(spark, "result_uploads", {"run_id": "a", "line_id": 9}), str(tmp_path)
    )
    assert values(archive_df, "folder", "line_id") == [("a", 9), ("b", 3)]
