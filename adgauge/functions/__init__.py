"""Column expressions: parsing, funnel rates, and the forecast and profit formulas."""
