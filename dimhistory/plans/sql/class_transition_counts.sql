-- Class pairs of consecutive snapshots, by a self join.
WITH s AS ({player_snapshots})
SELECT b.current_season AS season, a.scoring_class AS from_class, b.scoring_class AS to_class, count(*) AS players
FROM s a JOIN s b ON b.player_id = a.player_id AND b.current_season = a.current_season + 1
GROUP BY 1, 2, 3
