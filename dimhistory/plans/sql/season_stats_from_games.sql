-- Season lines from box scores.
SELECT player_id, season, count(DISTINCT game_id) AS gp, avg(CAST(pts AS DOUBLE)) AS pts,
       avg(CAST(reb AS DOUBLE)) AS reb, avg(CAST(ast AS DOUBLE)) AS ast, count(*) AS lines
FROM ({game_lines}) GROUP BY player_id, season
