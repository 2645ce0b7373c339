SELECT sku, stats_date, category_1_name, category_2_name, type_name, product, model, c.offer_id,
       project_index, customer_key, company_name, id, created_at,
       added_to_cart_total, units_ordered, unique_visitors_product_page, search_and_catalog_impressions,
       added_to_cart_from_product_page, ordered_amount,
       search_and_catalog_position, price_elasticity_conversion_views_to_order,
       coalesce(advertising_budget_today, 0) AS advertising_budget_today,
       coalesce(advertising_pressure_today, 0) AS advertising_pressure_today,
       product_price, morning_price_unchanged, unit_cost_price, 0.5::DOUBLE AS base_fixed_cost_per_unit,
       redemption_prct, unit_margin, cr1, cr2
FROM extract_sales
LEFT JOIN extract_categories c USING (customer_key, sku)
LEFT JOIN extract_advertising USING (customer_key, sku, stats_date)
LEFT JOIN extract_prices USING (customer_key, sku)
LEFT JOIN extract_self_cost USING (customer_key, sku)
