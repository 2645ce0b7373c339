"""Tests for deduplication in the source extracts and for the feature mart built from them."""

from decimal import Decimal

import pytest

from adgauge import Assumptions, Sources
from adgauge.plans import extracts, mart, queries
from adgauge.sources.tables import filter_by_seller
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, day, make_df, sources, table, values


def test_ad_extract_keeps_latest_load_with_revenue(spark):
    loads = [
        {"date_load": timestamp_at(1, 8), "expences": 50},
        {"date_load": timestamp_at(1, 9)},
        {"date_load": timestamp_at(1, 11), "revenue": 0},
    ]
    ads_df = extracts.extract_advertising(table(spark, "ad_stats", *loads))
    assert values(ads_df, "advertising_budget_today", "advertising_pressure_today") == [
        (0.1, 10)
    ]


def test_price_extract_keeps_earliest_price(spark):
    prices_df = table(
        spark,
        "price_history",
        {"price": 120, "created_at": timestamp_at(2)},
        {"price": 100},
    )
    assert values(extracts.extract_prices(prices_df), "morning_price_unchanged") == [
        100
    ]


def test_reused_offer_id_maps_to_its_first_product(spark):
    loads = [
        {"marketplace_product_id": 2},
        {"date_load": timestamp_at(5)},
        {"sku": "x"},
        {"customer_key": "B"},
    ]
    costs_df = extracts.extract_self_cost(table(spark, "unit_costs", *loads))
    assert values(costs_df, "customer_key", "offer_id", "sku") == [
        ("A", "X", 2),
        ("A", "x", 1),
        ("B", "X", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_best_position_and_breaks_ties_by_lowest_id(
    spark, partitions
):
    loads = [
        {"id": 7},
        {"id": 3},
        {"id": 1, "position_category": "100.001"},
        {"id": 2, "ordered_units": 0},
    ]
    assert values(
        extracts.selling_days(
            table(spark, "sales_funnel", *loads).repartition(partitions)
        ),
        "id",
    ) == [3]


def test_sales_metrics_round_half_away_from_zero(spark):
    row = {
        "revenue": "10.5",
        "ordered_units": 2,
        "conv_tocart": "12.345",
        "position_category": "12000.005",
    }
    sales_df = extracts.extract_sales(
        table(spark, "sales_funnel", row), table(spark, "sellers")
    )
    actual = values(
        sales_df,
        "ordered_amount",
        "unit_margin",
        "cr1",
        "search_and_catalog_position",
        "project_index",
    )
    assert actual == [
        (11, Decimal("2.63"), Decimal("0.1235"), Decimal("12000.01"), None)
    ]


def test_mart_keeps_sales_without_matching_master_data_or_ads(spark):
    source_tables = sources(
        spark, sales_funnel=[{}], price_history=[{}], ad_stats=[{"date_period": day(2)}]
    )
    mart_df = mart.feature_mart(mart.Extracts.of(source_tables))
    columns = [
        "offer_id",
        "category_1_name",
        "morning_price_unchanged",
        "advertising_pressure_today",
    ]
    assert values(mart_df, *columns) == [(None, None, 1000, 0)]


def test_cost_join_fans_out_for_sku_with_two_offers(spark):
    costs = [{"self_cost": 40}, {"sku": "Y", "self_cost": 60}]
    inputs = mart.Extracts.of(sources(spark, sales_funnel=[{}], unit_costs=costs))
    assert values(mart.feature_mart(inputs), "units_ordered", "unit_cost_price") == [
        (5, 40),
        (5, 60),
    ]
    assert values(mart.daily_metrics(inputs), "units_ordered", "unit_cost_price") == [
        (10, 60)
    ]


def test_daily_metrics_match_rolled_up_mart(spark, awkward_dir):
    inputs = mart.Extracts.of(Sources.from_folder(spark, awkward_dir))
    assert_same_rows(
        mart.daily_metrics(inputs),
        mart.roll_up(mart.normalize(mart.feature_mart(inputs))),
    )


def test_all_null_group_has_zero_sum_and_null_mean_and_max(spark):
    measures = {"units_ordered": "x", "search_and_catalog_position": "", "cr1": "NaN"}
    rollup_df = mart.roll_up(
        mart.normalize(
            make_df(spark, {"sku": 1, "stats_date": "2026-01-01", **measures})
        )
    )
    assert values(rollup_df, *measures) == [(0, None, None)]


def test_mart_applies_custom_assumptions(spark):
    assumptions = Assumptions(
        Decimal("0.75"), Decimal("0.2"), fixed_cost_per_unit=3, price_elasticity=-1.5
    )
    inputs = mart.Extracts.of(
        sources(spark, sales_funnel=[{}], price_history=[{}]), assumptions
    )
    columns = [
        "redemption_prct",
        "unit_margin",
        "base_fixed_cost_per_unit",
        mart.AVG_COLUMNS[1],
    ]
    assert values(mart.daily_metrics(inputs, assumptions), *columns) == [
        (0.75, 200, 3, -1.5)
    ]


@pytest.mark.parametrize("name", mart.Extracts._fields)
def test_single_seller_extract_matches_filtered_full_extract(spark, awkward_dir, name):
    extract = getattr(queries, f"extract_{name}")
    seller_df = extract(spark, awkward_dir, seller="SL_7001")
    assert not seller_df.isEmpty()
    assert_same_rows(
        seller_df, filter_by_seller(extract(spark, awkward_dir), "SL_7001")
    )
