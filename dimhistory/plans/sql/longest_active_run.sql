-- Longest active run per player, ties to the earliest start.
WITH v AS (SELECT *, CAST(end_season - start_season + 1 AS INTEGER) AS run_length
           FROM ({players_scd_merge}) WHERE isactive),
r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY run_length DESC, start_season) AS rn FROM v)
SELECT player_id, scoring_class, start_season, end_season, run_length FROM r WHERE rn = 1
