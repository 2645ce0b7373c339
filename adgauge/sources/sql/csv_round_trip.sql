SELECT * FROM sales_funnel
