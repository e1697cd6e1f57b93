"""Player valuation: market value models, next-year projections, and rankings of under- and overvalued players."""
