"""Transfer reports on player market value and performance."""
