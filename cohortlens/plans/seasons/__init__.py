"""School season dashboard: games, ticket sales and gameday revenue, per season and across all seasons."""
