-- The 1998 rows of the full load without the active flag.
SELECT player_id, current_season, player_name, height, college, country, draft_year, draft_number, season_stats,
       scoring_class, years_since_last_played
FROM ({player_snapshots}) WHERE current_season = 1998
