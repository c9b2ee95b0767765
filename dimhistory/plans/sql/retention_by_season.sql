-- Players with a fact in s and in s + 1, by a self join.
WITH f AS (SELECT player_id, season FROM ({season_facts})),
seasons AS (SELECT CAST(s AS INTEGER) AS season FROM generate_series(1996, 2021) AS g(s)),
c AS (SELECT a.season, count(*) AS active, count(b.player_id) AS retained
      FROM f a LEFT JOIN f b ON b.player_id = a.player_id AND b.season = a.season + 1
      GROUP BY a.season)
SELECT s.season, CAST(coalesce(c.active, 0) AS BIGINT) AS active, CAST(coalesce(c.retained, 0) AS BIGINT) AS retained,
       CASE WHEN coalesce(c.active, 0) > 0 THEN CAST(c.retained AS DOUBLE) / c.active END AS retention
FROM seasons s LEFT JOIN c ON c.season = s.season
