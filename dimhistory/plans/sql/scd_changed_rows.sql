-- Open runs with another state in 2022: the old run and a new one.
WITH o AS ({scd_open_rows}),
     s AS (SELECT * FROM ({player_snapshots}) WHERE current_season = 2022),
     c AS (SELECT o.player_id, o.scoring_class AS old_class, o.isactive AS old_active, o.start_season,
                  s.scoring_class AS new_class, s.isactive AS new_active
           FROM o JOIN s ON o.player_id = s.player_id
           WHERE o.scoring_class IS DISTINCT FROM s.scoring_class OR o.isactive IS DISTINCT FROM s.isactive)
SELECT player_id, old_class AS scoring_class, old_active AS isactive, start_season, 2021 AS end_season FROM c
UNION ALL
SELECT player_id, new_class, new_active, 2022, 2022 FROM c
