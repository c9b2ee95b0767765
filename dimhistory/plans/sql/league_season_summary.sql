-- Facts per league and season.
SELECT league_code, season, count(*) AS players, CAST(sum(gp) AS BIGINT) AS total_gp,
       avg(CAST(pts AS DOUBLE)) AS mean_pts, count(*) FILTER (WHERE pts > 20) AS stars
FROM ({season_facts}) GROUP BY league_code, season
