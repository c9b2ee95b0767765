-- Player seasons with two or more distinct valid lines.
WITH v AS (
    SELECT DISTINCT * FROM player_seasons
    WHERE player_id IS NOT NULL AND season BETWEEN 1996 AND 2022 AND gp IS NOT NULL AND gp >= 0
      AND (pts IS NULL OR pts >= 0) AND (reb IS NULL OR reb >= 0) AND (ast IS NULL OR ast >= 0)
),
g AS (SELECT player_id, season, count(*) AS versions, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at
      FROM v GROUP BY player_id, season HAVING count(*) >= 2)
SELECT g.player_id, g.season, g.versions, g.first_loaded_at, g.last_loaded_at, f.pts AS final_pts
FROM g JOIN ({season_facts}) f ON f.player_id = g.player_id AND f.season = g.season
