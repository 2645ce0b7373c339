"""Operators for daily time series with missing dates.

Window frames are calendar-day ranges rather than row counts, so a missing day is never mistaken
for the one before it. Inputs have one row per key and day, which bounds every window partition by
the number of calendar days.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    first,
    isnull,
    last,
    row_number,
    struct,
    unix_date,
)


class Lookback(NamedTuple):
    """A feature that applies the SQL ``aggregate`` to ``source`` from ``furthest`` to ``nearest`` days back.

    There are typically dozens of features, so they are rendered as SQL and sent to the JVM in one call.
    """

    name: str
    source: str
    aggregate: str
    furthest: int
    nearest: int

    def over_calendar(self, keys: Sequence[str], date_col: str) -> str:
        """Return the feature as a SQL window expression, which is null if the date range has no values."""
        frame = f"RANGE BETWEEN {self.furthest} PRECEDING AND {self.nearest} PRECEDING"
        window = (
            f"PARTITION BY {', '.join(keys)} ORDER BY unix_date({date_col}) {frame}"
        )
        return f"{self.aggregate}({self.source}) OVER ({window})"

    def of_group(self) -> Column:
        """Return the feature as a group aggregate filtered on ``_age``, falling back to the value at ``_age = 0``."""
        agg_sql = f"{self.aggregate}({self.source}) FILTER (WHERE _age >= {self.nearest} AND _age <= {self.furthest})"
        return expr(
            f"coalesce({agg_sql}, {_latest_value_sql(self.source)}) AS {self.name}"
        )


def calendar_lag(name: str, source: str, days: int) -> Lookback:
    """Define a lag feature: the value exactly ``days`` days earlier."""
    return Lookback(name, source, "max", days, days)


def trailing_mean(name: str, source: str, days: int) -> Lookback:
    """Define a rolling mean of the non-null values in the previous ``days`` days, excluding the current day."""
    return Lookback(name, source, "avg", days, 1)


def calendar_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a per-key window whose range frames are measured in days."""
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def value_days_ago(source: str, days: int, window: WindowSpec) -> Column:
    """Return the value of ``source`` exactly ``days`` days earlier, or null if that date is missing."""
    return F.max(source).over(window.rangeBetween(-days, -days))


def with_lookbacks(
    df: DataFrame, keys: Sequence[str], date_col: str, lookbacks: Sequence[Lookback]
) -> DataFrame:
    """Add all ``lookbacks`` in one window pass, falling back to the current value when a range has no values."""
    features = (
        f"coalesce({spec.over_calendar(keys, date_col)}, {spec.source}) AS {spec.name}"
        for spec in lookbacks
    )
    return df.drop(*(spec.name for spec in lookbacks)).selectExpr("*", *features)


def filter_recent_days(
    df: DataFrame, keys: Sequence[str], date_col: str, max_age: int
) -> DataFrame:
    """Keep rows within ``max_age`` days of their key's latest date, adding the difference in days as ``_age``."""
    newest_first = (
        Window.partitionBy(*keys)
        .orderBy(desc(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = df.withColumns(
        {
            "_place": row_number().over(newest_first),
            "_age": datediff(first(date_col).over(newest_first), date_col),
        }
    )
    # The row number limit is implied by the age filter, but Spark can push it down below the window.
    return ranked.filter(
        (col("_place") <= max_age + 1) & (col("_age") <= max_age)
    ).drop("_place")


def get_latest_with_lookbacks(
    df: DataFrame, keys: Sequence[str], date_col: str, lookbacks: Sequence[Lookback]
) -> DataFrame:
    """Return the latest ``with_lookbacks`` row per key, without computing features for earlier dates."""
    max_age = max((spec.furthest for spec in lookbacks), default=0)
    df = df.drop(*(spec.name for spec in lookbacks))
    latest_values = [current_value(name) for name in df.columns if name not in keys]
    return (
        filter_recent_days(df, keys, date_col, max_age)
        .groupBy(*keys)
        .agg(*latest_values, *(spec.of_group() for spec in lookbacks))
    )


def current_value(name: str) -> Column:
    """Return an aggregate expression that selects column ``name`` from the row with ``_age = 0``."""
    return expr(f"{_latest_value_sql(name)} AS `{name}`")


def filter_near_batch_dates(
    table: DataFrame, batch: DataFrame, date_col: str, margin_days: int = 0
) -> DataFrame:
    """Filter ``table`` to within ``margin_days`` of any date in a materialized ``batch``, allowing predicate pushdown.

    The distinct dates are collected to the driver; their count is bounded by the number of calendar days.
    """
    batch_days = [
        row[0]
        for row in batch.select(unix_date(date_col)).dropna().distinct().collect()
    ]
    nearby_days = sorted(
        {
            day + offset
            for day in batch_days
            for offset in range(-margin_days, margin_days + 1)
        }
    )
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in nearby_days)
    return table.filter(f"{date_col} IN ({dates_sql or 'NULL'})")


def as_of_join(
    days: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each row of ``days`` to its key's latest row in ``changes`` on or before that date.

    Both sides are unioned and the changes forward-filled, which avoids joining each day to
    every earlier change. The added columns are null before a key's first change.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, date_col)]
    timeline = days.unionByName(
        changes.select(*keys, date_col, struct(*value_cols).alias("_change")),
        allowMissingColumns=True,
    )
    is_day_row = isnull("_change")
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_day_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_in_force", last("_change", ignorenulls=True).over(fill_window)
        )
        .filter(is_day_row)
        .select(*days.columns, "_in_force.*")
    )


def _latest_value_sql(name: str) -> str:
    return f"max(`{name}`) FILTER (WHERE _age = 0)"
