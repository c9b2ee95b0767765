-- Raw league codes not in the league list.
SELECT league_code, count(*) AS row_count FROM player_seasons
WHERE league_code IS NOT NULL AND league_code NOT IN (SELECT league_code FROM leagues)
GROUP BY league_code
