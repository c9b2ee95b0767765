-- The snapshots' state through 2021.
SELECT player_id, current_season AS season, scoring_class, isactive
FROM ({player_snapshots}) WHERE current_season <= 2021
