"""Extract teams, standings, rosters, squads and games from the logged responses of a sports data API."""
