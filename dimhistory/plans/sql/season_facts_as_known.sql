-- For each load time of a player's season, the best line loaded until then; then runs of equal figures.
WITH valid AS (
    SELECT * FROM player_seasons
    WHERE player_id IS NOT NULL AND season BETWEEN 1996 AND 2022 AND gp >= 0
      AND coalesce(pts, 0) >= 0 AND coalesce(reb, 0) >= 0 AND coalesce(ast, 0) >= 0
), times AS (
    SELECT DISTINCT player_id, season, loaded_at AS t FROM valid
), known AS (
    SELECT player_id, season, t, gp, pts, reb, ast
    FROM times JOIN valid USING (player_id, season)
    WHERE loaded_at <= t
    QUALIFY row_number() OVER (
        PARTITION BY player_id, season, t
        ORDER BY loaded_at DESC, batch_id DESC, pts DESC NULLS LAST, gp DESC, reb DESC NULLS LAST, ast DESC NULLS LAST) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY t)
            - row_number() OVER (PARTITION BY player_id, season, gp, pts, reb, ast ORDER BY t) AS run
    FROM known
), spans AS (
    SELECT player_id, season, gp, pts, reb, ast, min(t) AS known_from
    FROM runs GROUP BY player_id, season, gp, pts, reb, ast, run
)
SELECT player_id, season, gp, pts, reb, ast,
       CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       known_from, lead(known_from) OVER (PARTITION BY player_id, season ORDER BY known_from) AS known_to
FROM spans
