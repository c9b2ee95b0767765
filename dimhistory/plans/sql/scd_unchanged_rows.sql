-- Open runs with the same state in 2022, extended.
WITH o AS ({scd_open_rows}),
     s AS (SELECT * FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT o.player_id, o.scoring_class, o.isactive, o.start_season, 2022 AS end_season
FROM o JOIN s ON o.player_id = s.player_id
 AND o.scoring_class IS NOT DISTINCT FROM s.scoring_class AND o.isactive IS NOT DISTINCT FROM s.isactive
