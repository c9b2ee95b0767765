-- Draft groups of the 2022 snapshot; stars from the facts.
WITH s AS (SELECT player_id, draft_year FROM ({player_snapshots}) WHERE current_season = 2022),
st AS (SELECT DISTINCT player_id FROM ({season_facts}) WHERE pts > 20)
SELECT s.draft_year, count(*) AS players, count(st.player_id) AS ever_star,
       CAST(count(st.player_id) AS DOUBLE) / count(*) AS star_share
FROM s LEFT JOIN st ON st.player_id = s.player_id
GROUP BY s.draft_year
