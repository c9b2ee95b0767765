-- Current profile college against the 2022 snapshot's.
WITH c AS ({profile_current}),
s AS (SELECT player_id, college FROM ({player_snapshots}) WHERE current_season = 2022)
SELECT c.player_id, c.college AS profile_college, s.college AS snapshot_college
FROM c JOIN s ON s.player_id = c.player_id
WHERE c.college IS NOT NULL AND s.college IS NOT NULL AND c.college <> s.college
