-- Players by years since their last fact, at 2022.
SELECT CAST(2022 - last_season AS INTEGER) AS years_since_last_played, count(*) AS players
FROM (SELECT player_id, max(season) AS last_season FROM ({season_facts}) GROUP BY player_id)
GROUP BY 1
