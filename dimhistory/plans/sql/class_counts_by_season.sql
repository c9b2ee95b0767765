-- Snapshot rows per season by class and activity.
SELECT current_season, count(*) AS players, count(*) FILTER (WHERE isactive) AS active,
       count(*) FILTER (WHERE scoring_class = 'star') AS star,
       count(*) FILTER (WHERE scoring_class = 'good') AS good,
       count(*) FILTER (WHERE scoring_class = 'average') AS average,
       count(*) FILTER (WHERE scoring_class = 'bad') AS bad
FROM ({player_snapshots}) GROUP BY current_season
