-- Version 2022 equals the backfill as of 2022.
WITH s AS (SELECT * FROM ({player_snapshots}) WHERE current_season <= 2022),
numbered AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_id, scoring_class, isactive ORDER BY current_season) AS grp
    FROM s
)
SELECT player_id, scoring_class, isactive,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season,
       2022 AS current_season
FROM numbered
GROUP BY player_id, scoring_class, isactive, grp
