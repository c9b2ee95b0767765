-- Raw lines per season split into rejected, copies, superseded and kept.
WITH r AS ({season_fact_rejects}),
v AS (
    SELECT * FROM player_seasons
    WHERE player_id IS NOT NULL AND season BETWEEN 1996 AND 2022 AND gp IS NOT NULL AND gp >= 0
      AND (pts IS NULL OR pts >= 0) AND (reb IS NULL OR reb >= 0) AND (ast IS NULL OR ast >= 0)
),
lc AS (SELECT season, count(*) AS line_count FROM player_seasons GROUP BY season),
rj AS (SELECT season, count(*) AS rejected FROM r GROUP BY season),
vc AS (SELECT season, count(*) AS valid FROM v GROUP BY season),
dv AS (SELECT season, count(*) AS distinct_valid FROM (SELECT DISTINCT * FROM v) GROUP BY season),
k AS (SELECT season, count(*) AS kept FROM ({season_facts}) GROUP BY season)
SELECT lc.season, lc.line_count, coalesce(rj.rejected, 0) AS rejected,
       coalesce(vc.valid, 0) - coalesce(dv.distinct_valid, 0) AS copies,
       coalesce(dv.distinct_valid, 0) - coalesce(k.kept, 0) AS superseded,
       coalesce(k.kept, 0) AS kept
FROM lc
LEFT JOIN rj ON rj.season IS NOT DISTINCT FROM lc.season
LEFT JOIN vc ON vc.season IS NOT DISTINCT FROM lc.season
LEFT JOIN dv ON dv.season IS NOT DISTINCT FROM lc.season
LEFT JOIN k ON k.season IS NOT DISTINCT FROM lc.season
