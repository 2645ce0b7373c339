"""Time-series features for each SKU and day: 28 lags and 6 trailing means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import desc

from adgauge.keys import DAY, SKU_KEY, existing_columns
from adgauge.operators import timeseries
from adgauge.operators.ranking import first_per_key
from adgauge.operators.timeseries import Lookback, calendar_lag, trailing_mean

# Source columns that get a one-day lag, keyed by feature name prefix.
SERIES = {
    "cr1": "cr1",
    "cr2": "cr2",
    "advertising_budget": "advertising_budget_today",
    "advertising_pressure": "advertising_pressure_today",
    "impressions": "search_and_catalog_impressions",
    "search_and_catalog_position": "search_and_catalog_position",
    "added_to_cart": "added_to_cart_total",
}
# Series that get longer lags and trailing means, with their lookback periods in days.
LAGGED = ("cr1", "cr2", "impressions")
LAG_DAYS = (2, 9, 10, 11, 12, 13, 14)
AVERAGED, MEAN_DAYS = ("cr1", "cr2"), (5, 15, 30)

FEATURES = (
    *(
        calendar_lag(f"{prefix}_yesterday", source, 1)
        for prefix, source in SERIES.items()
    ),
    *(
        calendar_lag(f"{prefix}_m{days}", SERIES[prefix], days)
        for days in LAG_DAYS
        for prefix in LAGGED
    ),
    *(
        trailing_mean(f"{prefix}_avg{days}", SERIES[prefix], days)
        for days in MEAN_DAYS
        for prefix in AVERAGED
    ),
)


def sku_calendar_window() -> WindowSpec:
    """Return a window partitioned by seller and SKU, for frames measured in calendar days."""
    return timeseries.calendar_window(SKU_KEY, DAY)


def history_features(
    daily: DataFrame, features: Sequence[Lookback] = FEATURES
) -> DataFrame:
    """Add lookback features to normalized rows that are unique per SKU and day.

    A feature falls back to the current day's value when history is missing. Features whose source
    column is not in ``daily`` are skipped, and rows with a null SKU or date are dropped.
    """
    return timeseries.with_lookbacks(
        _drop_null_keys(daily),
        existing_columns(daily, SKU_KEY),
        DAY,
        _get_available_features(features, daily),
    )


def get_latest_per_sku(history: DataFrame) -> DataFrame:
    """Return the latest row for each SKU, regardless of its age."""
    newest_first = [desc(DAY), *existing_columns(history, ["id"])]
    return first_per_key(
        _drop_null_keys(history), existing_columns(history, SKU_KEY), newest_first
    )


def compute_latest_features(
    daily: DataFrame, features: Sequence[Lookback] = FEATURES
) -> DataFrame:
    """Compute ``get_latest_per_sku(history_features(daily))`` with minimal processing of older rows."""
    keys = existing_columns(daily, SKU_KEY)
    return timeseries.get_latest_with_lookbacks(
        _drop_null_keys(daily), keys, DAY, _get_available_features(features, daily)
    )


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(f"sku IS NOT NULL AND {DAY} IS NOT NULL")


def _get_available_features(
    features: Sequence[Lookback], daily: DataFrame
) -> list[Lookback]:
    return [feature for feature in features if feature.source in daily.columns]
