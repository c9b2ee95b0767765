-- The facts themselves, with the 2022 snapshot's name.
WITH f AS ({season_facts}),
     s AS (SELECT player_id, player_name FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT f.player_id, s.player_name, f.season, f.gp, f.pts, f.reb, f.ast
FROM f JOIN s ON s.player_id = f.player_id
