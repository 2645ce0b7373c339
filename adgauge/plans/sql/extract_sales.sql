SELECT id, date_load AS created_at, project_index, customer_key, company_name, name AS product,
       NULL::VARCHAR AS model, sku, stats_date,
       round(revenue)::BIGINT AS ordered_amount,
       ordered_units AS units_ordered,
       round(position_category, 2)::DECIMAL(10, 2) AS search_and_catalog_position,
       hits_view AS impressions, hits_view_pdp AS pdp_impressions,
       hits_view_search AS search_and_catalog_impressions,
       hits_tocart AS added_to_cart_total, hits_tocart_pdp AS added_to_cart_from_product_page,
       session_view AS unique_visitors, session_view_pdp AS unique_visitors_product_page,
       session_view_search AS unique_visitors_search,
       round(conv_tocart * 0.01, 4)::DECIMAL(10, 4) AS cr1,
       round(conv_tocart_pdp * 0.01, 4)::DECIMAL(10, 4) AS cr1_pdp,
       round(conv_tocart_search * 0.01, 4)::DECIMAL(10, 4) AS cr1_search,
       if(hits_tocart > 0, least(1, ordered_units / hits_tocart), 0) AS cr2,
       if(hits_tocart_pdp > 0, least(1, ordered_units / hits_tocart_pdp), 0) AS cr2_pdp,
       revenue::DOUBLE / ordered_units AS product_price,
       (margin_cents::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS unit_margin,
       0.9::DECIMAL(10, 9) AS redemption_prct
FROM (
    SELECT *, (revenue::DECIMAL(30, 4) * 10000)::HUGEINT AS sold,
           sign(sold) * ((abs(sold) + 100 * ordered_units) // (200 * ordered_units)) AS margin_cents
    FROM selling_days
)
LEFT JOIN sellers USING (customer_key)
