"""Test the end-to-end invariants and physical plan of the recommendation pipeline."""

import re

import pytest
from pyspark.sql.functions import rand

from adgauge import Sources, recommend
from adgauge.plans import history, scenarios
from adgauge.plans.mart import read_daily_metrics
from adgauge.plans.queries import model_scoring
from adgauge.plans.recommend import recommend_every_day, recommend_from_daily
from adgauge.sources.files import materialize
from adgauge.sources.tables import filter_by_seller, read_table
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan
from tests.rows import day, sources, values


def test_single_day_matches_hand_computed_result(spark):
    (row,) = recommend(
        sources(spark, sales_funnel=[{}], ad_stats=[{}]), pressures=[0, 40, 60]
    ).collect()
    assert (row.stats_date, row.current_pressure, row.optimal_pressure) == (
        day(1),
        10,
        0,
    )
    # Two orders at a price of 1000, with a 90% redemption rate and a unit cost of half the price plus 0.5.
    metrics = [row[name] for name in (*scenarios.FORECASTS, "expected_profit")]
    assert metrics == pytest.approx([108.5, 1000, 0.01, 0.2, 2, 2 * (900 - 500.5)])


def test_uses_latest_date_per_sku(spark):
    inputs = sources(
        spark, sales_funnel=[{"sku": 1, "date_period": day(-59)}, {"sku": 2}]
    )
    assert values(recommend(inputs), "sku", "stats_date") == [
        (1, day(-59)),
        (2, day(1)),
    ]


def test_returns_empty_result_without_sales_or_candidates(spark):
    assert recommend(sources(spark)).isEmpty()
    assert recommend(sources(spark, sales_funnel=[{}]), pressures=[]).isEmpty()


def test_result_is_invariant_to_row_order_and_duplicate_loads(spark, awkward_dir):
    inputs = Sources.from_folder(spark, awkward_dir)
    duplicated_tables = {
        name: df.union(df).repartition(5, rand(1))
        for name, df in inputs.loads().items()
    }
    assert_same_rows(recommend(inputs._replace(**duplicated_tables)), recommend(inputs))


def test_recommendations_are_independent_across_sellers(spark, awkward_dir):
    inputs = Sources.from_folder(spark, awkward_dir)
    assert_same_rows(
        recommend(inputs, "SL_7001"), filter_by_seller(recommend(inputs), "SL_7001")
    )


@pytest.mark.parametrize("pressures", [range(101), [60, -10, 25, 25, 150, 3]])
def test_peak_search_matches_exhaustive_search(spark, awkward_dir, pressures):
    inputs = Sources.from_folder(spark, awkward_dir)
    exhaustive_df = recommend(inputs, pressures=pressures, models=scenarios.FORMULAS)
    assert_same_rows(recommend(inputs, pressures=pressures), exhaustive_df)


def test_plan_avoids_python_udfs_prunes_columns_and_pushes_down_filters(
    spark, data_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        recommend(Sources.from_folder(spark, data_dir), "SL_7001"), "formatted"
    )
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    assert "price_history" not in plan and "company_name" not in plan
    assert "EqualTo(customer_key,SL_7001), GreaterThan(ordered_units,0)" in plan


def test_loads_are_partially_deduplicated_before_shuffle(spark, data_dir):
    plan = get_physical_plan(recommend(Sources.from_folder(spark, data_dir)))
    for sort_column in ("position_category", "expences", "unit_cost_price"):
        assert re.search(
            rf"Exchange hashpartitioning.*\n.*WindowGroupLimit.*{sort_column}.*Partial",
            plan,
        )


def test_all_history_features_share_one_window(spark, awkward_dir):
    plan = get_physical_plan(
        history.history_features(
            materialize(read_daily_metrics(spark, awkward_dir), "daily")
        )
    )
    assert (plan.count("Window ["), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_four_pandas_models_share_one_arrow_eval_node(spark, data_dir):
    assert (
        get_physical_plan(model_scoring(spark, data_dir)).count("ArrowEvalPython") == 1
    )


def test_search_codegen_stays_below_jit_method_size_limit(spark, data_dir, configure):
    configure("spark.sql.adaptive.enabled", "false")
    daily_df = read_daily_metrics(spark, data_dir)
    for result_df in (recommend_from_daily(daily_df), recommend_every_day(daily_df)):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)",
                        get_physical_plan(result_df, "codegen"),
                    ),
                )
            )
            < 8000
        )
