WITH newest AS (
    SELECT DISTINCT ON (customer_key, sku, stats_date)
           customer_key, models_sku AS sku, date_period AS stats_date, expences
    FROM ad_stats
    ORDER BY date_load DESC, expences
)
SELECT customer_key, sku, count(*) AS ad_days, sum(expences)::DECIMAL(28, 4) AS total_spend,
       count(*) FILTER (id IS NULL) AS unseen_days,
       (sum(expences) FILTER (id IS NULL))::DECIMAL(28, 4) AS unseen_spend,
       max(stats_date) FILTER (id IS NULL) AS last_unseen
FROM newest
LEFT JOIN selling_days USING (customer_key, sku, stats_date)
GROUP BY customer_key, sku
HAVING unseen_days > 0
