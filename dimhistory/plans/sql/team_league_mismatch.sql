-- Facts whose team is missing, unknown or in another league.
SELECT f.player_id, f.season, f.league_code, f.team_code, t.league_code AS team_league
FROM ({season_facts}) f LEFT JOIN teams t ON t.team_code = f.team_code
WHERE f.team_code IS NULL OR t.team_code IS NULL OR f.league_code IS NULL OR t.league_code <> f.league_code
