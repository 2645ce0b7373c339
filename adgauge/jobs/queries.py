"""Query entry points that run the write jobs on a data directory. Stored results are read back and returned.

Output paths default to scratch directories that exist for the lifetime of the application.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adgauge.jobs import staged
from adgauge.keys import DAY, SELLER
from adgauge.plans import mart, uploads
from adgauge.plans.recommend import recommend, recommend_every_day, recommend_from_daily
from adgauge.sources.files import new_scratch_path, write_parquet
from adgauge.sources.tables import Sources, read_table

logger = logging.getLogger(__name__)

SUMMARY_COLUMNS = ["current_pressure", "expected_orders", "expected_profit"]


def feature_mart(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Join sales with catalogue, advertising, price and cost data, and save the result as a run stage."""
    extracts = mart.Extracts.of(Sources.from_folder(spark, data_dir))
    return _run(spark, runs_dir, run_id).stage(
        "feature_mart", lambda: mart.feature_mart(extracts)
    )


def daily_metrics(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    runs_dir: str | None = None,
) -> DataFrame:
    """Aggregate the feature mart by seller, SKU and day, and save the result as a run stage."""
    return _run(spark, runs_dir, run_id).stage(
        "daily_metrics", lambda: mart.read_daily_metrics(spark, data_dir)
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stage's row count and duration in seconds for all sellers. Nothing is written."""
    return staged.count_stages(Sources.from_folder(spark, data_dir))


def normalize_uploads(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Parse uploaded metrics into dates and numbers. Rows without a valid date are reported as rejects."""
    return uploads.normalize_uploads(
        _read_uploads_and_report_rejects(spark, data_dir, rejects)
    )


def upload_intake(
    spark: SparkSession,
    data_dir: str,
    date_format: str | None = "dd.MM.yyyy",
    output: str | None = None,
) -> DataFrame:
    """Write uploaded metrics as a typed table, along with an audit of the cells that were changed or rejected."""
    uploads_df = read_table(spark, data_dir, "metric_uploads")
    output = output or new_scratch_path(spark, "intake")
    write_parquet(
        uploads.normalize_uploads(uploads_df, date_format), f"{output}/metrics"
    )
    return write_parquet(
        uploads.audit_cells(uploads_df, date_format), f"{output}/findings"
    )


def recommend_from_uploads(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Find the optimal pressure per SKU from uploaded daily metrics. Undated rows are reported as rejects."""
    return recommend_from_daily(
        uploads.aggregate_daily_uploads(
            _read_uploads_and_report_rejects(spark, data_dir, rejects)
        )
    )


def _read_uploads_and_report_rejects(
    spark: SparkSession, data_dir: str, rejects: str | None
) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "metric_uploads")
    rejects = rejects or new_scratch_path(spark, "undated_lines")
    if reject_count := write_parquet(
        uploads.filter_undated_lines(uploads_df), rejects
    ).count():
        logger.warning(
            "%d uploaded lines have no readable date; they are listed in %s",
            reject_count,
            rejects,
        )
    return uploads_df


def _run(
    spark: SparkSession, runs_dir: str | None, run_id: str | None
) -> staged.RunFolder:
    return staged.RunFolder(spark, runs_dir or new_scratch_path(spark, "runs"), run_id)
