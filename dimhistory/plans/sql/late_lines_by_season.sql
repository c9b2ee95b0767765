-- Valid lines loaded on or after January 1 of season + 2.
WITH v AS (
    SELECT *, loaded_at >= make_timestamp(season + 2, 1, 1, 0, 0, 0) AS late FROM player_seasons
    WHERE player_id IS NOT NULL AND season BETWEEN 1996 AND 2022 AND gp IS NOT NULL AND gp >= 0
      AND (pts IS NULL OR pts >= 0) AND (reb IS NULL OR reb >= 0) AND (ast IS NULL OR ast >= 0)
)
SELECT season, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       count(DISTINCT player_id) FILTER (WHERE late) AS late_players, max(loaded_at) AS last_loaded_at
FROM v GROUP BY season
