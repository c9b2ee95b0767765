-- Earliest fact season.
SELECT min(season) AS first_season FROM ({season_facts})
