-- Returns after a gap, from the latest earlier fact.
WITH f AS (SELECT player_id, season FROM ({season_facts})),
p AS (SELECT a.player_id, a.season, max(b.season) AS last_season
      FROM f a JOIN f b ON b.player_id = a.player_id AND b.season < a.season
      GROUP BY a.player_id, a.season)
SELECT player_id, season, last_season, CAST(season - last_season - 1 AS INTEGER) AS seasons_away
FROM p WHERE season - last_season - 1 >= 1
