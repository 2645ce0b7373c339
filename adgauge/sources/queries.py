"""Queries that read and write a data folder's tables using SQL, CSV, catalog tables and snapshots."""

import uuid
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adgauge.keys import SELLER
from adgauge.session import create_local_df
from adgauge.sources import snapshots
from adgauge.sources.csv_files import write_csv
from adgauge.sources.files import new_scratch_path
from adgauge.sources.schemas import SOURCE_TABLES, TABLES
from adgauge.sources.tables import read_table, read_tables

PRICES_SINCE = """
SELECT h.customer_key, h.product_id, h.offer_id, h.price, h.created_at, p.type_id
FROM price_history AS h
LEFT JOIN products AS p ON p.sku = h.product_id AND p.customer_key = h.customer_key
WHERE h.customer_key = :seller AND h.created_at >= :since
"""
ARCHIVE_AD_STATS = """
INSERT INTO IDENTIFIER(:archive)
SELECT * FROM ad_stats WHERE date_period >= :first_day AND date_period < :end_day
"""
ARCHIVED_RANGES = (
    (date(2025, 11, 1), date(2026, 1, 1)),
    (date(2025, 12, 1), date(2026, 3, 1)),
)


def csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    table: str = "sales_funnel",
    output: str | None = None,
) -> DataFrame:
    """Export a table as CSV and read it back."""
    return write_csv(
        read_table(spark, data_dir, table),
        output or new_scratch_path(spark, f"{table}.csv"),
    )


def run_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each uploaded run in its own partition and return a summary of the archive."""
    uploads_df = read_table(spark, data_dir, "result_uploads")
    archive_df = snapshots.archive_runs(
        uploads_df, output or new_scratch_path(spark, "snapshots")
    )
    return snapshots.summarize_archive(archive_df)


def _generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"
