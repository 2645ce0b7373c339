"""Tests for lag and trailing mean features over calendar-day windows."""

import pytest

from adgauge.plans import history
from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.queries import rollup_uploads
from tests.compare import assert_same_rows
from tests.rows import day, make_df, values


def features(spark, cr1_by_day, *columns):
    daily_df = make_df(
        spark, *({"sku": 1, "stats_date": day(n), "cr1": cr1} for n, cr1 in cr1_by_day)
    )
    return [
        row[1:]
        for row in values(history.history_features(daily_df), "stats_date", *columns)
    ]


def test_lag_over_date_gap_falls_back_to_current_value(spark):
    lags = features(spark, [(1, 0.1), (2, 0.2), (4, 0.4)], "cr1_yesterday", "cr1_m2")
    assert lags == [(0.1, 0.1), (0.1, 0.2), (0.4, 0.2)]


def test_trailing_mean_excludes_current_day(spark):
    assert features(spark, [(1, 0.1), (2, 0.2), (3, 0.3)], "cr1_avg5")[
        -1
    ] == pytest.approx((0.15,))


def test_missing_days_and_values_do_not_count_as_zero(spark):
    last_row = features(
        spark,
        [(1, 1.0), (2, 2.0), (6, None), (7, 9.0)],
        "cr1_avg5",
        "cr1_avg15",
        "cr1_yesterday",
    )[-1]
    assert last_row == (2, 1.5, 9)


def test_rows_with_null_sku_or_date_are_dropped(spark):
    keys = [(1, day(1)), (None, day(1)), (2, None)]
    daily_df = make_df(
        spark, *({"sku": sku, "stats_date": date, "cr1": 0.1} for sku, date in keys)
    )
    assert (
        values(history.history_features(daily_df), "sku")
        == values(history.get_latest_per_sku(daily_df), "sku")
        == [1]
    )


def test_duplicate_dates_do_not_fan_out_rows(spark):
    assert len(features(spark, [(1, 0.1), (1, 0.2), (2, 0.3)], "cr1_yesterday")) == 3


@pytest.mark.parametrize("read", [read_daily_metrics, rollup_uploads])
def test_latest_features_match_latest_history_row(spark, awkward_dir, read):
    daily_df = read(spark, awkward_dir)
    expected_df = history.get_latest_per_sku(history.history_features(daily_df))
    assert_same_rows(
        history.compute_latest_features(daily_df)[expected_df.columns], expected_df
    )
