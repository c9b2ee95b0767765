-- Previous season's state by a self join on season - 1.
WITH s AS (SELECT * FROM ({player_snapshots}) WHERE current_season <= 2021),
     firsts AS (SELECT player_id, min(current_season) AS first_season FROM s GROUP BY player_id)
SELECT a.player_id, a.current_season, a.scoring_class, a.isactive,
       p.scoring_class AS previous_scoring_class, p.isactive AS previous_isactive,
       CAST(CASE WHEN a.current_season = fs.first_season THEN 0
                 WHEN p.player_id IS NULL THEN 1
                 WHEN p.scoring_class IS DISTINCT FROM a.scoring_class
                   OR p.isactive IS DISTINCT FROM a.isactive THEN 1
                 ELSE 0 END AS INTEGER) AS change_indicator
FROM s a
JOIN firsts fs ON fs.player_id = a.player_id
LEFT JOIN s p ON p.player_id = a.player_id AND p.current_season = a.current_season - 1
