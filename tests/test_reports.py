"""Test each exact report against hand-computed results on small inputs."""

from adgauge.reports.advice import compute_stability
from tests.rows import timestamp_at, day, on, values


def test_rollup_groups_null_categories_and_returns_null_rates_for_zero_denominators(
    ask,
):
    actual = ask(
        "category_funnel_rollup",
        "depth category_1_name type_name sku_count units cart_rate order_rate",
        sales_funnel=[
            on(1),
            on(2),
            {"sku": 2, "hits_view_search": 0, "hits_tocart": 0},
        ],
        products=[{}],
        categories=[{"category_1_name": "Home", "type_name": "Mug"}],
    )
    unknown = (1, 5, None, None)
    home = (1, 10, 0.025, 0.2)
    assert actual == [
        (0, None, None, 2, 15, 0.025, 0.3),
        *[
            (1, None, None, *unknown),
            (1, "Home", None, *home),
            (2, None, None, *unknown),
            (2, "Home", None, *home),
        ],
        *[(3, None, None, *unknown), (3, "Home", "Mug", *home)],
    ]


def test_weeks_start_on_monday_and_spend_change_requires_consecutive_weeks(ask):
    ads = [on(4), on(5, expences=30), on(11, expences=20)]
    columns = "week_start ad_spend ad_ratio total_ratio spend_change"
    assert ask(
        "weekly_ad_efficiency", columns, ad_stats=ads, sales_funnel=[on(6), on(19)]
    ) == [
        (day(-2), 10, 0.1, None, None),
        (day(5), 50, 0.25, 0.01, 40),
        (day(19), 0, None, 0, None),
    ]


def test_pressure_bands_round_up_and_clamp_out_of_range_values(ask):
    ads = [
        on(day_num, expences=spend)
        for day_num, spend in enumerate([-5, 1, "10.4", "10.5", 100, 101, 900], 1)
    ]
    actual = ask(
        "pressure_response_bands",
        "band day_count",
        ad_stats=ads,
        sales_funnel=map(on, range(1, 9)),
    )
    assert actual == [(0, 2), (10, 2), (20, 1), (100, 1), (110, 2)]


def test_step_effects_require_ten_point_daily_change_and_use_five_day_windows(ask):
    positions = {0: 999, 1: 80, 5: 100, 6: 50, 7: 40, 10: 30, 11: 999}
    funnel = [
        on(day_num, position_category=position)
        for day_num, position in positions.items()
    ]
    ads = [on(6), on(7, expences=19), on(10, expences=70), on(11, expences=70)]
    columns = "stats_date old_pressure new_pressure position_before position_after"
    assert ask("pressure_step_effects", columns, sales_funnel=funnel, ad_stats=ads) == [
        (day(6), 0, 10, 90, 40)
    ]


def test_price_is_effective_from_its_creation_date(ask):
    end_of_day = {"created_at": timestamp_at(2, 23.9)}
    prices = [
        {**end_of_day, "price": 2000},
        {**end_of_day, "price": 1250},
        {"created_at": timestamp_at(4), "price": 0},
    ]
    columns = "stats_date list_price price_ratio"
    actual = ask(
        "price_in_force",
        columns,
        price_history=prices,
        sales_funnel=map(on, range(1, 5)),
    )
    assert actual == [
        (day(1), None, None),
        (day(2), 1250, 0.8),
        (day(3), 1250, 0.8),
        (day(4), 0, None),
    ]


def test_reverting_to_earlier_price_starts_new_period(ask):
    prices = [
        {"created_at": timestamp_at(n), "price": price}
        for n, price in ((1, 5), (2, 5), (2, 9), (3, 0), (4, 5))
    ]
    assert ask(
        "price_periods",
        "valid_from valid_to price previous_price observations",
        price_history=prices * 2,
    ) == [
        (timestamp_at(1), timestamp_at(3), 5, None, 2),
        (timestamp_at(3), timestamp_at(4), 0, 5, 1),
        (timestamp_at(4), None, 5, 0, 1),
    ]


def test_spend_ranking_breaks_ties_by_sku_and_returns_null_share_for_zero_total(ask):
    ads = [
        {"models_sku": sku, "expences": spend}
        for sku, spend in ((3, 30), (2, 30), (1, -10))
    ]
    ads.append({"customer_key": "B", "models_sku": 4, "expences": 0})
    actual = ask("sku_spend_ranking", "sku place running_share", ad_stats=ads)
    assert actual == [(1, 3, 1), (2, 1, 0.6), (3, 2, 1.2), (4, 1, None)]


def test_realized_profit_counts_each_sale_once_at_highest_positive_cost(ask):
    costs = [
        {},
        {"sku": "Y", "self_cost": 200},
        {"marketplace_product_id": 2, "sku": "Z", "self_cost": 0},
    ]
    columns = "stats_date revenue ad_cost goods_cost running_profit"
    assert ask(
        "realized_profit",
        columns,
        sales_funnel=[on(1), on(3, sku=2)],
        ad_stats=[{}],
        unit_costs=costs,
    ) == [
        (day(1), 4500, 450, 1002.5, 3047.5),
        (day(3), 4500, 0, 2502.5, 5045),
    ]


def test_conversion_drop_requires_five_recent_days_and_rate_strictly_below_half_of_mean(
    ask,
):
    def make_history(sku, start, rate):
        return [
            *(on(n, sku=sku, conv_tocart="0.3") for n in (start, 4, 6, 8, 15)),
            on(16, sku=sku, conv_tocart=rate),
        ]

    funnel = (
        make_history(1, 1, "0.1499")
        + make_history(2, 1, "0.15")
        + make_history(3, 0, 0)
    )
    assert ask(
        "conversion_drops", "sku history_days history_mean", sales_funnel=funnel
    ) == [(1, 5, 0.3)]
