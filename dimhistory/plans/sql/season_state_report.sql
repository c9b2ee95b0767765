-- Class and active flag at 2022, by name (NULL last), then id.
SELECT player_id, player_name, scoring_class, isactive
FROM ({player_snapshots}) WHERE current_season = 2022
ORDER BY player_name ASC NULLS LAST, player_id
