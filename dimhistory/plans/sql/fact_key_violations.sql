-- Keys repeated or with a NULL part.
SELECT player_id, season, count(*) AS row_count FROM player_seasons
GROUP BY player_id, season
HAVING count(*) > 1 OR player_id IS NULL OR season IS NULL
