-- 2022 players without an open run.
WITH o AS ({scd_open_rows}),
     s AS (SELECT * FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT s.player_id, s.scoring_class, s.isactive, 2022 AS start_season, 2022 AS end_season
FROM s WHERE s.player_id NOT IN (SELECT player_id FROM o)
