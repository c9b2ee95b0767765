-- Raw lines with the first validation rule they break.
SELECT * FROM (
    SELECT *,
           CASE WHEN player_id IS NULL THEN 'null_player_id'
                WHEN season IS NULL OR season < 1996 OR season > 2022 THEN 'bad_season'
                WHEN gp IS NULL OR gp < 0 THEN 'bad_gp'
                WHEN pts < 0 OR reb < 0 OR ast < 0 THEN 'negative_stat' END AS reason
    FROM player_seasons
) WHERE reason IS NOT NULL
