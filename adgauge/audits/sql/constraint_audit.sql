WITH filled AS (
    SELECT 'sales_funnel' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sales_funnel
    UNION ALL BY NAME
    SELECT 'ad_stats' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ad_stats
    UNION ALL BY NAME
    SELECT 'price_history' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM price_history
    UNION ALL BY NAME
    SELECT 'unit_costs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unit_costs
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM categories
    UNION ALL BY NAME
    SELECT 'sellers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sellers
    UNION ALL BY NAME
    SELECT 'recommendations' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (offer_id)))
    FROM recommendations
)
SELECT table_name, 'not_null' AS rule, column_list, row_count, row_count - cells AS violations
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_list VALUE cells)
UNION ALL
SELECT 'sales_funnel', 'unique', 'id', count(*),
       count(*) - count(DISTINCT (id)) FROM sales_funnel
UNION ALL
SELECT 'products', 'unique', 'sku', count(*),
       count(*) - count(DISTINCT (sku)) FROM products
UNION ALL
SELECT 'categories', 'unique', 'type_id', count(*),
       count(*) - count(DISTINCT (type_id)) FROM categories
UNION ALL
SELECT 'sellers', 'unique', 'customer_key', count(*),
       count(*) - count(DISTINCT (customer_key)) FROM sellers
UNION ALL
SELECT 'recommendations', 'unique', 'id', count(*),
       count(*) - count(DISTINCT (id)) FROM recommendations
UNION ALL
SELECT 'recommendations', 'unique', 'stats_date,sku', count(*),
       count(*) - count(DISTINCT (stats_date, sku)) FROM recommendations
UNION ALL
SELECT 'sales_funnel', 'grain', 'customer_key,sku,date_period', count(*),
       count(*) - count(DISTINCT (customer_key, sku, date_period)) FROM sales_funnel
UNION ALL
SELECT 'ad_stats', 'grain', 'customer_key,models_sku,date_period', count(*),
       count(*) - count(DISTINCT (customer_key, models_sku, date_period)) FROM ad_stats
UNION ALL
SELECT 'price_history', 'grain', 'customer_key,product_id,created_at', count(*),
       count(*) - count(DISTINCT (customer_key, product_id, created_at)) FROM price_history
UNION ALL
SELECT 'unit_costs', 'grain', 'customer_key,sku,date_load', count(*),
       count(*) - count(DISTINCT (customer_key, sku, date_load)) FROM unit_costs
