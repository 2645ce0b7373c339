"""Sessionize each seller's funnel rows by load timestamp.

``session_window`` would shuffle all of a seller's rows to one task. Instead, the stream is pre-aggregated
into tumbling windows (slots) as long as the session gap. Rows in one slot always share a session, so sessions
are built by merging slots, and the number of slots per seller is bounded by elapsed time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window

from adgauge.functions.funnel import is_valid_sale
from adgauge.keys import SELLER
from adgauge.streaming.live import DerivedTable


def load_sessions(
    sales_funnel: DataFrame, folder: str, gap_minutes: int = 30
) -> DerivedTable:
    """Build a table with one row per session, including open ones. A gap over ``gap_minutes`` ends a session.

    Late data can merge two sessions, so each micro-batch replaces all sessions of the affected sellers.
    """
    slots_df = sales_funnel.groupBy(
        SELLER, window("date_load", f"{gap_minutes} minutes").start.alias("slot")
    ).agg(
        F.min("date_load").alias("first_load"),
        F.max("date_load").alias("last_load"),
        count("*").alias("row_count"),
        count_if(is_valid_sale()).alias("valid_rows"),
        F.min("date_period").alias("oldest_day"),
        F.max("date_period").alias("newest_day"),
    )

    def recompute_sessions(changed_df: DataFrame, all_slots_df: DataFrame) -> DataFrame:
        affected_df = all_slots_df.join(
            changed_df.select(SELLER).distinct(), SELLER, "left_semi"
        )
        return _sessionize_slots(affected_df, timedelta(minutes=gap_minutes))

    return DerivedTable(
        slots_df, [SELLER, "slot"], folder, recompute_sessions, [SELLER]
    )


def _sessionize_slots(slots_df: DataFrame, gap: timedelta) -> DataFrame:
    seller_window = Window.partitionBy(SELLER).orderBy("slot")
    exceeds_gap = col("first_load") > lag("last_load").over(seller_window) + lit(gap)
    return (
        slots_df.withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(seller_window))
        .groupBy(SELLER, "session")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("row_count").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
            F.min("oldest_day").alias("oldest_day"),
            F.max("newest_day").alias("newest_day"),
        )
        .drop("session")
    )
