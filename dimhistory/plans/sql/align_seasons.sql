-- 1997 snapshot full-outer-joined to the 1998 facts.
WITH s AS (SELECT * FROM ({player_snapshots}) WHERE current_season = 1997),
     t AS (SELECT * FROM ({season_facts}) WHERE season = 1998)
SELECT coalesce(s.player_id, t.player_id) AS player_id,
       s.current_season AS prev_season, s.scoring_class AS prev_scoring_class,
       s.years_since_last_played AS prev_years_since_last_played,
       t.season AS fact_season, t.gp AS fact_gp, t.pts AS fact_pts
FROM s FULL OUTER JOIN t ON s.player_id = t.player_id
