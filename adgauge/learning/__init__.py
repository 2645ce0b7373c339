"""Models that use historical data to estimate the relationships assumed by the built-in formulas."""
