-- Runs of equal (college, country) through 2022.
WITH s AS ({player_snapshots}),
numbered AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY player_id, college, country ORDER BY current_season) AS grp
    FROM s
)
SELECT player_id, college, country,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season,
       2022 AS current_season
FROM numbered
GROUP BY player_id, college, country, grp
