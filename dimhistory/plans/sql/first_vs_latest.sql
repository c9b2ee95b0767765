-- Ratio of the last fact's points to the first's, from the facts.
WITH f AS ({season_facts}),
     b AS (SELECT player_id, min(season) AS lo, max(season) AS hi FROM f GROUP BY player_id),
     s AS (SELECT player_id, scoring_class FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT b.player_id, s.scoring_class,
       CAST(l.pts AS DOUBLE) / CASE WHEN fi.pts = 0 THEN 1.0 ELSE CAST(fi.pts AS DOUBLE) END * 100.0 AS performance
FROM b
JOIN f fi ON fi.player_id = b.player_id AND fi.season = b.lo
JOIN f l ON l.player_id = b.player_id AND l.season = b.hi
JOIN s ON s.player_id = b.player_id
