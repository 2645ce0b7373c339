"""Process daily metrics uploaded as text, an alternative input to the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from adgauge.functions.dates import as_date, parse_date_strict
from adgauge.functions.numeric import as_number, clamp_rate
from adgauge.keys import DAY
from adgauge.plans import mart
from adgauge.sources.schemas import UPLOAD_MEASURES


def normalize_uploads(
    uploads_df: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Parse uploaded strings into dates and numbers. Unparseable values become null.

    Dates are parsed as yyyy-MM-dd, falling back to ``date_format`` if provided.
    """
    parsed_df = uploads_df.withColumn(
        DAY, coalesce(as_date(uploads_df, DAY), _parse_fallback_date(date_format))
    )
    return mart.normalize(parsed_df, keep=["line_id"])


def audit_cells(uploads_df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Return one row per cell with a data quality issue, and the value ``normalize_uploads`` uses instead.

    The ``finding`` is ``missing``, ``other_format``, ``unreadable`` or ``clamped``.
    """
    null_date = lit(None).cast("date")
    null_number = lit(None).cast("double")

    def build_audit_struct(
        name: str,
        finding: Column,
        used_date: Column = null_date,
        used_number: Column = null_number,
    ) -> Column:
        return struct(
            lit(name).alias("column_name"),
            when(isnull(name), "missing").otherwise(finding).alias("finding"),
            col(name).cast("string").alias("raw_value"),
            used_date.alias("used_date"),
            used_number.alias("used_number"),
        )

    def audit_measure(name: str) -> Column:
        number = as_number(uploads_df, name)
        clamped = (
            when(~number.between(0, 1), clamp_rate(number))
            if name in mart.RATES
            else null_number
        )
        return build_audit_struct(
            name,
            when(number.isNull(), "unreadable").when(clamped.isNotNull(), "clamped"),
            null_date,
            clamped,
        )

    is_not_iso = as_date(uploads_df, DAY).isNull()
    fallback_date = when(is_not_iso, _parse_fallback_date(date_format))
    date_audit = build_audit_struct(
        DAY,
        when(fallback_date.isNotNull(), "other_format").when(is_not_iso, "unreadable"),
        fallback_date,
    )
    cell_audits = array(
        build_audit_struct("sku", lit(None)),
        date_audit,
        *map(audit_measure, UPLOAD_MEASURES)
    )
    return uploads_df.select("line_id", inline(cell_audits)).filter(
        isnotnull("finding")
    )


def filter_undated_lines(uploads_df: DataFrame) -> DataFrame:
    """Return the raw rows that downstream stages cannot use because their date is missing or unparseable."""
    return uploads_df.filter(as_date(uploads_df, DAY).isNull())


def aggregate_daily_uploads(uploads_df: DataFrame) -> DataFrame:
    """Aggregate rows with a valid date by SKU and day, with the number of input rows as ``line_count``."""
    valid_df = normalize_uploads(uploads_df).filter(isnotnull(DAY))
    return mart.roll_up(valid_df, count("*").alias("line_count"))


def _parse_fallback_date(date_format: str | None) -> Column:
    return (
        parse_date_strict(col(DAY), date_format)
        if date_format
        else lit(None).cast("date")
    )
