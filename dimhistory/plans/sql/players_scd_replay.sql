-- Every version v equals the backfill as of v.
WITH snaps AS ({player_snapshots}),
s AS (
    SELECT v.version, snaps.* FROM snaps, generate_series(1996, 2022) AS v(version)
    WHERE snaps.current_season <= v.version
),
numbered AS (
    SELECT *, current_season - row_number() OVER (
        PARTITION BY version, player_id, scoring_class, isactive ORDER BY current_season) AS grp
    FROM s
)
SELECT player_id, scoring_class, isactive,
       CAST(min(current_season) AS INTEGER) AS start_season,
       CAST(max(current_season) AS INTEGER) AS end_season,
       CAST(version AS INTEGER) AS current_season
FROM numbered
GROUP BY version, player_id, scoring_class, isactive, grp
