-- Top ten by improvement per 2022 league.
WITH p AS ({first_vs_latest}),
n AS (SELECT player_id, count(*) AS seasons FROM ({season_facts}) GROUP BY player_id),
l AS (SELECT player_id, league_code FROM ({season_facts}) WHERE season = 2022),
c AS (SELECT l.league_code, p.player_id, p.performance FROM p JOIN n USING (player_id) JOIN l USING (player_id)
      WHERE n.seasons >= 2 AND p.performance IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY league_code ORDER BY performance DESC, player_id) AS rk FROM c)
SELECT league_code, CAST(rk AS INTEGER) AS rank_in_league, player_id, performance FROM r WHERE rk <= 10
