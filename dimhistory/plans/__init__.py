"""Jobs over the player feeds, each a function of (spark, source folder)."""
