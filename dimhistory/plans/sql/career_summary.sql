-- Careers from the facts rather than the arrays.
WITH f AS ({season_facts}),
s AS (SELECT player_id, player_name FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT f.player_id, s.player_name, min(f.season) AS first_season, max(f.season) AS last_season,
       CAST(count(*) AS INTEGER) AS seasons_played,
       CAST(coalesce(sum(f.gp), 0) AS BIGINT) AS total_gp,
       CASE WHEN coalesce(sum(f.gp) FILTER (WHERE f.pts IS NOT NULL AND f.gp IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(CAST(f.pts AS DOUBLE) * f.gp) FILTER (WHERE f.pts IS NOT NULL AND f.gp IS NOT NULL)
                 / sum(f.gp) FILTER (WHERE f.pts IS NOT NULL AND f.gp IS NOT NULL) END AS career_pts
FROM f JOIN s ON s.player_id = f.player_id
GROUP BY f.player_id, s.player_name
