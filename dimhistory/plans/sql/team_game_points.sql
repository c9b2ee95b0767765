-- Points per team and game.
SELECT game_id, team_code, max(season) AS season, count(DISTINCT player_id) AS players,
       CAST(coalesce(sum(pts), 0) AS BIGINT) AS points
FROM ({game_lines}) GROUP BY game_id, team_code
