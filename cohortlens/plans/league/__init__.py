"""Basketball league business analytics: team finances, player contracts and their workbooks."""
