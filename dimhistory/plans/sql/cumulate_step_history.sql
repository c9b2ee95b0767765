-- The 1998 rows of the full load, history columns only.
SELECT player_id, current_season, player_name, height, college, country, draft_year, draft_number, season_stats
FROM ({player_snapshots}) WHERE current_season = 1998
