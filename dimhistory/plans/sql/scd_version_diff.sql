-- Set differences of versions 2021 and 2022.
WITH a AS (SELECT player_id, scoring_class, isactive, start_season, end_season FROM ({players_scd})),
     b AS (SELECT player_id, scoring_class, isactive, start_season, end_season FROM ({players_scd_merge}))
SELECT 'removed' AS change, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'added' AS change, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
