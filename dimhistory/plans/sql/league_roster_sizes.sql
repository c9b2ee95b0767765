-- Facts per team and season with the team's league.
SELECT f.team_code, f.season, t.league_code AS team_league, count(*) AS players
FROM ({season_facts}) f LEFT JOIN teams t ON t.team_code = f.team_code
GROUP BY f.team_code, f.season, t.league_code
