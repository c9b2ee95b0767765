-- Disagreements of games-derived and delivered games played, 2019 to 2022.
WITH g AS (SELECT player_id, season, gp AS games_gp FROM ({season_stats_from_games}) WHERE season BETWEEN 2019 AND 2022),
f AS (SELECT player_id, season, gp AS facts_gp FROM ({season_facts})
      WHERE season BETWEEN 2019 AND 2022 AND player_id IN (SELECT player_id FROM game_logs)),
j AS (SELECT coalesce(f.player_id, g.player_id) AS player_id, coalesce(f.season, g.season) AS season,
             f.facts_gp, g.games_gp
      FROM f FULL OUTER JOIN g ON f.player_id = g.player_id AND f.season = g.season)
SELECT player_id, season, facts_gp, games_gp,
       CASE WHEN games_gp IS NULL THEN 'missing_in_games' WHEN facts_gp IS NULL THEN 'missing_in_facts'
            ELSE 'gp_mismatch' END AS status
FROM j WHERE games_gp IS NULL OR facts_gp IS NULL OR facts_gp <> games_gp
