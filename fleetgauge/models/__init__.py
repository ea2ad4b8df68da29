"""Statistical models of the fleet's readings."""
