WITH logs AS (
    SELECT customer_key, sku, ln(revenue::DOUBLE / ordered_units) AS price,
           ln(ordered_units / hits_view_search) AS conversion
    FROM selling_days
    WHERE revenue > 0 AND hits_view_search > 0
), centred AS (
    SELECT customer_key, sku, price - avg(price) OVER product AS x, conversion - avg(conversion) OVER product AS y
    FROM logs
    WINDOW product AS (PARTITION BY customer_key, sku)
)
SELECT category_1_name, count(*) AS day_count, count(DISTINCT (customer_key, sku)) AS sku_count,
       CASE WHEN sum(x * x) >= 1e-9 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
LEFT JOIN extract_categories USING (customer_key, sku)
GROUP BY category_1_name
