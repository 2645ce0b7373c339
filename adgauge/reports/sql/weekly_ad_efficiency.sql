WITH weeks AS (
    SELECT customer_key, date_trunc('week', stats_date)::DATE AS week_start,
           coalesce(sum(a.expences), 0)::DECIMAL(28, 4) AS ad_spend,
           coalesce(sum(a.revenue), 0)::DECIMAL(28, 4) AS ad_revenue,
           coalesce(sum(s.revenue), 0)::DECIMAL(28, 4) AS sales_revenue
    FROM selling_days s
    FULL JOIN ad_days a USING (customer_key, sku, stats_date)
    GROUP BY ALL
)
SELECT w.*, w.ad_spend::DOUBLE / nullif(w.ad_revenue, 0) AS ad_ratio,
       w.ad_spend::DOUBLE / nullif(w.sales_revenue, 0) AS total_ratio,
       (w.ad_spend - e.ad_spend)::DECIMAL(28, 4) AS spend_change
FROM weeks w
LEFT JOIN weeks e ON e.customer_key = w.customer_key AND e.week_start = w.week_start - 7
