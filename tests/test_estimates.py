"""Tests that the approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import col, explode, sequence

from adgauge.audits.loads import find_frequent_skus
from adgauge.audits.queries import approx_most_loaded_skus
from adgauge.definitions import build_sql_definition
from adgauge.reports import funnel, queries
from adgauge.sources.schemas import TABLES
from tests.compare import assert_same_rows, run_sql
from tests.rows import day, table, values


def test_selling_sku_counts_are_close_to_exact(spark, any_dir):
    sold_skus = defaultdict(lambda: defaultdict(set))
    for row in run_sql(any_dir, build_sql_definition("valid_funnel_rows")).to_pylist():
        sold_skus[row["customer_key"]][row["stats_date"]].add(row["sku"])
    estimates = queries.approx_selling_skus(spark, any_dir).collect()
    assert len(estimates) == sum(map(len, sold_skus.values()))
    for seller, date, daily_count, rolling_count in estimates:
        window_skus = set().union(
            *(
                skus
                for sale_date, skus in sold_skus[seller].items()
                if 0 <= (date - sale_date).days < 30
            )
        )
        assert (
            abs(daily_count - len(sold_skus[seller][date])) <= 1
            and abs(rolling_count - len(window_skus)) <= 1
        )


def test_selling_sku_counts_are_accurate_at_high_cardinality(spark):
    funnel_df = table(
        spark, "sales_funnel", *({"date_period": day(n)} for n in (1, 30, 31))
    )
    funnel_df = funnel_df.withColumn(
        "sku", explode(sequence(col("id") * 40_000, col("id") * 40_000 + 79_999))
    )
    counts = values(
        funnel.estimate_selling_sku_counts(funnel_df),
        "stats_date",
        "skus_today",
        "skus_30_days",
    )
    for (_, daily_count, rolling_count), exact in zip(
        counts, [80_000, 120_000, 120_000], strict=True
    ):
        assert (
            abs(daily_count / 80_000 - 1) < 0.03
            and abs(rolling_count / exact - 1) < 0.03
        )


def test_pressure_quantile_rank_error_is_within_one_percent(spark, any_dir):
    pressures = run_sql(
        any_dir,
        f"""SELECT category_1_name, list_sort(list(100 * expences::DOUBLE / revenue))
            FROM ({build_sql_definition("ad_days")})
            LEFT JOIN ({build_sql_definition("extract_categories")}) USING (customer_key, sku) GROUP BY ALL""",
    )
    exact = dict(
        zip(*(column.to_pylist() for column in pressures.columns), strict=True)
    )
    estimates = queries.approx_pressure_quantiles(spark, any_dir).collect()
    assert len(estimates) == 6 * len(exact)
    for category, percentile, count, pressure in estimates:
        lower_rank = bisect_left(exact[category], pressure - 1e-9)
        upper_rank = bisect_right(exact[category], pressure + 1e-9)
        assert count == len(exact[category]) and lower_rank < upper_rank
        assert (
            100 * upper_rank >= (percentile - 1) * count
            and 100 * lower_rank <= (percentile + 1) * count
        )


def test_most_loaded_skus_match_exact_counts_above_frequency_threshold(spark, any_dir):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, {TABLES[name].product} AS sku, count(*) AS estimated_rows,
                   (SELECT count(*) FROM {name}) AS table_rows FROM {name} GROUP BY 2"""
        for name in ("sales_funnel", "ad_stats", "price_history")
    )
    expected = run_sql(
        any_dir, f"FROM ({counts_sql}) WHERE estimated_rows >= 0.004 * table_rows"
    )
    assert_same_rows(approx_most_loaded_skus(spark, any_dir), expected)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    loads_df = spark.range(200_000, numPartitions=7).selectExpr(
        "if(id % 200 = 0, -1, if(id < 60000, -2, id)) AS sku"
    )
    frequent_df = find_frequent_skus({"sales_funnel": loads_df})
    assert values(frequent_df, "sku", "estimated_rows", "table_rows") == [
        (-2, 59_700, 200_000),
        (-1, 1000, 200_000),
    ]
