SELECT sku, stats_date, category_1_name, category_2_name, type_name, product, model, offer_id,
       project_index, customer_key, company_name,
       max(COLUMNS(['id', 'created_at'])),
       sum(COLUMNS([
           'added_to_cart_total', 'units_ordered', 'unique_visitors_product_page',
           'search_and_catalog_impressions', 'added_to_cart_from_product_page', 'ordered_amount'
       ]))::BIGINT,
       avg(COLUMNS(['search_and_catalog_position', 'price_elasticity_conversion_views_to_order'])),
       max(COLUMNS(['advertising_budget_today', 'advertising_pressure_today'])),
       max(COLUMNS([
           'product_price', 'morning_price_unchanged', 'unit_cost_price', 'base_fixed_cost_per_unit',
           'redemption_prct', 'unit_margin'
       ]))::DOUBLE,
       max(greatest(0, least(1, COLUMNS(['cr1', 'cr2']))))::DOUBLE
FROM feature_mart
GROUP BY ALL
