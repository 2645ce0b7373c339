"""Tests that jobs writing output handle interruptions, reruns and rejected runs safely."""

import logging
import re

import pytest
from pyspark.errors import PySparkException

from adgauge import Sources, recommend
from adgauge.definitions import build_sql_definition
from adgauge.jobs import queries, staged
from adgauge.jobs.staged import STAGES, RunFolder, count_stages, run_stages
from adgauge.keys import SKU_DAY_KEY
from adgauge.operators import skew
from adgauge.plans import extracts
from tests.compare import assert_same_rows, run_sql
from tests.plans import get_physical_plan
from tests.rows import (
    timestamp_at,
    day,
    with_failing_partition,
    on,
    sources,
    table,
    values,
    write_tables,
)


def lines(spark, *rows):
    return table(spark, "result_uploads", *rows)


@pytest.mark.parametrize("csv", [False, True])
def test_failed_run_resumes_after_last_completed_stage(
    spark, awkward_dir, tmp_path, caplog, csv
):
    source_tables = Sources.from_folder(spark, awkward_dir)
    other_run_df = RunFolder(spark, tmp_path, "other").stage(
        "daily_metrics", lambda: spark.range(3)
    )
    first_run = RunFolder(spark, tmp_path, "by hand", csv)
    daily_df = run_stages(first_run, source_tables, until="daily_metrics")
    with pytest.raises(PySparkException):
        first_run.stage("history_features", lambda: with_failing_partition(daily_df))
    assert "stage history_features: failed" in caplog.text

    # The sources are empty, so the result is only correct if the saved stages are reused.
    resumed_run = RunFolder(spark, tmp_path, "by hand", csv)
    assert_same_rows(run_stages(resumed_run, sources(spark)), recommend(source_tables))
    assert tuple(resumed_run.reports) == STAGES[7:]
    assert other_run_df.count() == 3


def test_bucketed_stages_avoid_shuffle_even_after_restart(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(staged, "MOST_LOADS_PER_BUCKET", 10)
    loads = [on(n, sku=sku) for sku in range(10) for n in (1, 2, 3)]
    plans = {}
    tables_before = spark.catalog.listTables()
    source_tables = sources(
        spark,
        sales_funnel=loads,
        ad_stats=[{}],
        unit_costs=[{}],
        products=[{}],
        price_history=[{}],
    )

    class PlanRecordingRun(RunFolder):
        def stage(self, name, build, **options):
            plans[name] = get_physical_plan(df := build())
            return super().stage(name, lambda: df, **options)

    root = tmp_path / "seller's 100%25 runs"
    run_stages(
        PlanRecordingRun(spark, root, "nightly"), source_tables, until="daily_metrics"
    )
    assert_same_rows(
        run_stages(PlanRecordingRun(spark, root, "nightly"), source_tables),
        recommend(source_tables),
    )
    assert [name for name in STAGES[5:8] if "Exchange" in plans[name]] == []
    assert spark.catalog.listTables() == tables_before


def test_hot_sku_with_many_loads_and_offers_does_not_skew_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(extracts, "LOADS_PER_SKU", 5)
    monkeypatch.setattr(skew, "MATCHES_PER_TASK", 2)
    funnel_rows = [on(n % 2, position_category=90 - n) for n in range(40)] + [
        {"sku": 2}
    ] * 2
    ad_rows = [on(n % 2, date_load=timestamp_at(3, n), expences=n) for n in range(40)]
    source_tables = sources(
        spark,
        sales_funnel=funnel_rows,
        ad_stats=ad_rows,
        unit_costs=[{"sku": n} for n in range(20)],
    )
    assert values(
        extracts.partition_sales_by_sku(source_tables.sales_funnel, 3),
        "position_category",
    ) == [51, 52, 100, 100]
    assert values(
        extracts.partition_ads_by_sku(source_tables.ad_stats, 3), "expences"
    ) == [38, 39]
    mart_df = run_stages(
        RunFolder(spark, tmp_path, "nightly"), source_tables, until="feature_mart"
    )
    assert "Exchange" in get_physical_plan(mart_df.groupBy(*SKU_DAY_KEY).count())
    assert_same_rows(
        run_stages(RunFolder(spark, tmp_path, "nightly"), source_tables),
        recommend(source_tables),
    )


def test_rebuilt_stage_invalidates_downstream_stages(spark, tmp_path):
    run = RunFolder(spark, tmp_path, "nightly")
    run.stage("feature_mart", lambda: spark.range(3))
    assert (
        run_stages(run, sources(spark, sales_funnel=[{}]), until="feature_mart").count()
        == 1
    )


def test_run_cannot_be_resumed_for_another_seller(spark, tmp_path):
    run_stages(
        RunFolder(spark, tmp_path, "nightly"), sources(spark), "A", until=STAGES[0]
    )
    with pytest.raises(ValueError, match="other settings"):
        run_stages(RunFolder(spark, tmp_path, "nightly"), sources(spark), "B")


def test_run_ids_with_colliding_folder_names_do_not_share_results(spark, tmp_path):
    run_stages(RunFolder(spark, tmp_path, "утро"), sources(spark), until=STAGES[0])
    with pytest.raises(ValueError, match="run_id"):
        RunFolder(spark, tmp_path, "вечер")
    assert (
        RunFolder(spark, tmp_path, "x" * 300).path
        != RunFolder(spark, tmp_path, "x" * 301).path
    )


def test_reports_all_stages_without_sales_and_logs_failed_stage(
    spark, tmp_path, caplog
):
    no_sales_dir = write_tables(
        tmp_path, ad_stats=[{}], sales_funnel=[{"ordered_units": 0}]
    )
    report_df = queries.stage_row_counts(spark, no_sales_dir)
    assert dict(values(report_df, "stage", "row_count")) == dict.fromkeys(STAGES, 0) | {
        "extract_advertising": 1
    }
    with pytest.raises(PySparkException):
        count_stages(
            sources(spark)._replace(
                price_history=with_failing_partition(table(spark, "price_history", {}))
            )
        )
    assert "stage extract_prices: failed" in caplog.text


def test_every_stage_is_counted_timed_and_logged(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "adgauge")
    report = values(
        queries.stage_row_counts(spark, awkward_dir),
        "stage_no",
        "stage",
        "row_count",
        "seconds",
    )
    assert [row[:2] for row in report] == list(enumerate(STAGES, 1))
    for _, stage, row_count, seconds in report:
        assert row_count == run_sql(awkward_dir, build_sql_definition(stage)).num_rows
        assert seconds is None if stage in STAGES[6:-1] else seconds > 0
        assert (
            f"stage {stage}: starting" in caplog.text
            and f"stage {stage}: {row_count} rows" in caplog.text
        )


def test_intake_parses_fallback_date_format_strictly_and_reports_corrections(
    spark, tmp_path
):
    dates = ["02.01.2026", "2.1.2026", "31.02.2026", "02.01.2026 ", "01.01.0000"]
    uploads = [
        *({"stats_date": text} for text in dates),
        {"sku": None, "cr1": "1.5", "cr2": "", "unit_margin": "-7"},
    ]
    input_dir = write_tables(tmp_path / "data", metric_uploads=uploads)
    findings_df = queries.upload_intake(spark, input_dir, output=str(tmp_path))
    assert values(
        findings_df, "line_id", "column_name", "finding", "used_date", "used_number"
    ) == [
        (1, "stats_date", "other_format", day(2), None),
        *(
            (line_id, "stats_date", "unreadable", None, None)
            for line_id in (2, 3, 4, 5)
        ),
        (6, "cr1", "clamped", None, 1),
        (6, "cr2", "unreadable", None, None),
        (6, "sku", "missing", None, None),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/metrics"), "stats_date") == [
        *[None] * 4,
        day(1),
        day(2),
    ]
    assert values(
        queries.upload_intake(spark, input_dir, None).filter("line_id = 1"), "finding"
    ) == ["unreadable"]
