"""Player analyses: totals, rates per 90 minutes, scores within each position, and market value correlations."""
