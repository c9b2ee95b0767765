-- Runs found by the difference of two row numbers (gaps and islands):
-- consecutive seasons with one state share season - rank.
WITH snaps AS ({player_snapshots}),
s AS (SELECT * FROM snaps WHERE current_season <= 2021),
numbered AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_id, scoring_class, isactive ORDER BY current_season) AS grp
    FROM s
)
SELECT player_id, scoring_class, isactive,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season,
       2021 AS current_season
FROM numbered
GROUP BY player_id, scoring_class, isactive, grp
