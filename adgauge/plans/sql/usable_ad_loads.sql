-- DuckDB divides decimals as doubles, so halves are rounded in whole ten-thousandths.
SELECT customer_key, models_sku AS sku, date_period AS stats_date, date_load, expences, revenue,
       (sign(spent) * ((200 * abs(spent) + earned) // (2 * earned)))::BIGINT AS pressure
FROM (
    SELECT *, (expences::DECIMAL(30, 4) * 10000)::HUGEINT AS spent,
           (revenue::DECIMAL(30, 4) * 10000)::HUGEINT AS earned
    FROM ad_stats
    WHERE revenue > 0
)
