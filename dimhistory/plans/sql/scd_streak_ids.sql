-- Running sum of the change indicator.
SELECT player_id, current_season, scoring_class, isactive,
       CAST(sum(change_indicator) OVER (PARTITION BY player_id ORDER BY current_season) AS BIGINT) AS streak_identifier
FROM ({scd_change_flags})
