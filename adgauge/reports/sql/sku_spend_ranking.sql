SELECT *, row_number() OVER by_spend AS place,
       (sum(ad_spend) OVER by_spend)::DOUBLE / nullif(sum(ad_spend) OVER (PARTITION BY customer_key), 0)
           AS running_share
FROM (
    SELECT customer_key, sku, sum(expences)::DECIMAL(28, 4) AS ad_spend,
           sum(revenue)::DECIMAL(28, 4) AS ad_revenue
    FROM ad_days
    GROUP BY ALL
)
WINDOW by_spend AS (PARTITION BY customer_key ORDER BY ad_spend DESC, sku)
