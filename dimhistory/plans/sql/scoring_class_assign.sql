-- Scoring class of each fact.
SELECT player_id, season, pts,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good'
            WHEN pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
FROM ({season_facts})
