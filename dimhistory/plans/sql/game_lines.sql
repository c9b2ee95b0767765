-- One row per resent-free line.
SELECT DISTINCT * FROM game_logs
