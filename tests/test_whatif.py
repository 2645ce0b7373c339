"""Test the what-if analyses and effect estimates against hand-computed results on small inputs.

A default order has revenue 900 and cost 500.5, so its profit is 399.5 minus 9 per point of pressure.
"""

from math import log

from tests.rows import timestamp_at, on

# No cart additions means no orders, so all pressures tie at a profit of 0.
UNSELLABLE_SKU = {"sku": 1, "hits_tocart": 0}
# The cart rate is already 100% (200 orders at zero pressure), so any added pressure reduces profit.
SATURATED_SKU = {"sku": 2, "conv_tocart": 100, "position_category": 1000}
# All cart additions come from ads. Profit is proportional to p (180 + p) (4000 - p) (399.5 - 9p), maximized at 23.
UNKNOWN_CONVERSION_SKU = {"sku": 3, "conv_tocart": 0, "position_category": 1000}
SAMPLE_SKUS = [UNSELLABLE_SKU, SATURATED_SKU, UNKNOWN_CONVERSION_SKU]
UNKNOWN_CONVERSION_BEST_PROFIT = 1000 * 203 / 180 * 0.00805 * 0.19885 * 192.5


def make_ad_spend_rows(*pressures):
    return [
        {"models_sku": sku, "expences": pressure}
        for sku, pressure in enumerate(pressures, 1)
    ]


def test_uplift_is_relative_to_current_pressure_even_above_100(ask):
    columns = "sku optimal_pressure current_profit uplift advice"
    assert ask(
        "pressure_uplift",
        columns,
        sales_funnel=SAMPLE_SKUS,
        ad_stats=make_ad_spend_rows(0, 180),
    ) == [
        (1, 0, 0, 0, "keep"),
        (2, 0, 382 * -1220.5, 79_900 + 382 * 1220.5, "lower"),
        (3, 23, 0, UNKNOWN_CONVERSION_BEST_PROFIT, "raise"),
    ]


def test_gradual_pressure_move_respects_max_step(ask):
    funnel = [
        UNSELLABLE_SKU,
        *({**UNKNOWN_CONVERSION_SKU, "sku": sku} for sku in range(2, 7)),
    ]
    ads = make_ad_spend_rows(4, 13, 12, 151, 105, -40)
    actual = ask(
        "gradual_pressure_move",
        "current_pressure next_pressure",
        sales_funnel=funnel,
        ad_stats=ads,
    )
    assert dict(actual) == {4: 0, 13: 23, 12: 22, 151: 141, 105: 95, -40: -30}


def test_break_even_range_excludes_zero_profit(ask):
    columns = "sku profitable_count lowest_pressure highest_pressure headroom"
    assert ask(
        "break_even_pressure",
        columns,
        sales_funnel=SAMPLE_SKUS,
        ad_stats=make_ad_spend_rows(0, 50),
    ) == [
        (1, 0, None, None, None),
        (2, 45, 0, 44, -6),
        (3, 44, 1, 44, 44),
    ]


def test_uniform_pressure_underperforms_per_sku_tuning_and_ties_select_lowest(ask):
    funnel = [
        {**UNSELLABLE_SKU, "customer_key": "B"},
        SATURATED_SKU,
        UNKNOWN_CONVERSION_SKU,
    ]
    columns = (
        "is_best customer_key candidate_pressure sku_count expected_profit tuned_profit"
    )
    actual = ask("seller_profit_curve", columns, sales_funnel=funnel)
    assert len(actual) == 202
    assert [row[1:] for row in actual if row[0]] == [
        ("A", 0, 2, 79_900, 79_900 + UNKNOWN_CONVERSION_BEST_PROFIT),
        ("B", 0, 1, 0, 0),
    ]


def test_alternative_assumptions_change_profit_and_can_reduce_pressure_to_zero(ask):
    columns = "sku redemption_percent fixed_cost optimal_pressure expected_profit pressure_shift"
    costs = [{"marketplace_product_id": 4, "self_cost": 700}]
    rows = ask(
        "assumption_sensitivity",
        columns,
        sales_funnel=[*SAMPLE_SKUS, {**UNKNOWN_CONVERSION_SKU, "sku": 4}],
        unit_costs=costs,
    )
    actual = {row[:3]: row[3:] for row in rows}
    assert (
        len(actual) == 32
        and actual[2, 70, 25] == (0, 200 * 175, 0)
        and actual[3, 90, 0.5] == (23, UNKNOWN_CONVERSION_BEST_PROFIT, 0)
    )
    assert actual[4, 90, 0.5][0] == 11 and actual[4, 70, 0.5] == (0, 0, -11)


def test_current_cost_is_max_of_latest_load_on_or_before_date(ask):
    loads = [
        (2, timestamp_at(0), 100),
        (2, timestamp_at(1, 23), 300),
        (2, timestamp_at(1, 23), 200),
        (2, timestamp_at(2), 900),
        (4, timestamp_at(1), -1),
        (5, timestamp_at(2), 7),
    ]
    costs = [
        {"marketplace_product_id": sku, "sku": sku, "date_load": ts, "self_cost": cost}
        for sku, ts, cost in loads
    ]
    funnel = [{**SATURATED_SKU, "sku": sku} for sku in (2, 4, 5)]
    columns = "sku current_cost expected_profit"
    actual = ask(
        "current_cost_recommendation", columns, sales_funnel=funnel, unit_costs=costs
    )
    assert actual == [(2, 300, 200 * 599.5), (4, -1, 79_900), (5, None, 79_900)]


def test_optimal_price_balances_margin_and_volume_and_ties_select_lowest(ask):
    # For price factor f, (900 f - 500.5) / f^3 is 428.7 at 0.8, 430.7 at 0.85 and 424.6 at 0.9.
    columns = "sku price_percent optimal_pressure expected_orders expected_profit"
    assert ask(
        "price_and_pressure_choice",
        columns,
        sales_funnel=[UNSELLABLE_SKU, SATURATED_SKU],
    ) == [
        (1, 80, 0, 0, 0),
        (2, 85, 0, 200 / 0.85**3, 200 / 0.85**3 * 264.5),
    ]


def test_calibration_fits_without_intercept_and_requires_pressure_change(ask):
    funnel = [
        on(1, hits_view_search=0),
        on(2, position_category=80),
        on(3, position_category=84),
        on(9),
    ]
    funnel += [on(day_num, customer_key="B") for day_num in (1, 2)]
    columns = "customer_key target pair_count slope rmse"
    actual = {
        r[:2]: r[2:]
        for r in ask(
            "calibrate_forecast", columns, sales_funnel=funnel, ad_stats=[on(2), on(3)]
        )
    }
    assert actual["A", "position"] == (2, -2, 8**0.5) and actual[
        "A", "log_impressions"
    ] == (2, log(1000) / 10, 0)
    assert actual["B", "position"] == (1, None, None)


def test_sku_regression_requires_five_days_and_varying_pressure(ask):
    def make_history(sku, num_days, daily_gain):
        return [
            on(day_num, sku=sku, position_category=100 - daily_gain * day_num)
            for day_num in range(num_days)
        ]

    funnel = (
        make_history(1, 5, 20)
        + make_history(2, 4, 20)
        + make_history(3, 5, 0)
        + make_history(4, 5, 20)
    )
    ads = [
        on(day_num, models_sku=sku, expences=10 * day_num)
        for sku in (1, 2, 3)
        for day_num in range(1, 5)
    ]
    actual = ask(
        "sku_pressure_slopes",
        "sku slope intercept r_squared",
        sales_funnel=funnel,
        ad_stats=ads,
    )
    assert actual == [
        (1, -2, 100, 1),
        (2, None, None, None),
        (3, 0, 100, None),
        (4, None, None, None),
    ]


def test_elasticity_uses_only_within_sku_variation(ask):
    # At twice the price, the same number of orders requires four times the impressions.
    funnel = [
        on(1),
        on(2, revenue=10_000, hits_view_search=4000),
        on(3, revenue=0),
        on(4, hits_view_search=0),
    ]
    funnel += [{"sku": 2}, {"sku": 3, "revenue": 77, "hits_view_search": 5}]
    columns = "category_1_name day_count sku_count elasticity"
    actual = ask(
        "category_price_elasticity",
        columns,
        sales_funnel=funnel,
        products=[{}],
        categories=[{}],
    )
    assert actual == [(None, 2, 2, None), ("1", 2, 1, -2)]


def test_sellers_without_measured_response_fall_back_to_built_in_slopes(ask):
    days = range(31)
    funnel = [
        on(n, **UNKNOWN_CONVERSION_SKU, customer_key=seller)
        for seller in ("varied", "steady")
        for n in days
    ]
    tables = {
        "sales_funnel": [*funnel, {**UNKNOWN_CONVERSION_SKU, "customer_key": "new"}],
        "ad_stats": [on(n, models_sku=3, customer_key="varied") for n in days[::2]],
    }
    # Pressure has no measured effect for the "varied" seller, so its optimal pressure is 0.
    actual = ask(
        "calibrated_optimal_pressure", "customer_key optimal_pressure slopes", **tables
    )
    assert actual == [
        ("new", 23, "built_in"),
        ("steady", 23, "built_in"),
        ("varied", 0, "measured"),
    ]
