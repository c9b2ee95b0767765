-- The 2022 rows of the full load.
SELECT * FROM ({player_snapshots}) WHERE current_season = 2022
