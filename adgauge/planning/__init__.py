"""Planning beyond a single pressure per SKU: what-if analysis, budget allocation, intervals and multi-day plans."""
