-- One clean fact per player and season: valid lines ranked by load time,
-- batch, figures and the other columns (NULL lowest), the top one cleaned.
WITH valid AS (
    SELECT * FROM player_seasons
    WHERE player_id IS NOT NULL
      AND season BETWEEN 1996 AND 2022
      AND gp IS NOT NULL AND gp >= 0
      AND (pts IS NULL OR pts >= 0)
      AND (reb IS NULL OR reb >= 0)
      AND (ast IS NULL OR ast >= 0)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id, season
        ORDER BY loaded_at DESC NULLS LAST, batch_id DESC NULLS LAST,
                 pts DESC NULLS LAST, gp DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
                 player_name DESC NULLS LAST, league_code DESC NULLS LAST, team_code DESC NULLS LAST,
                 age DESC NULLS LAST, height DESC NULLS LAST, weight DESC NULLS LAST,
                 college DESC NULLS LAST, country DESC NULLS LAST, draft_year DESC NULLS LAST,
                 draft_round DESC NULLS LAST, draft_number DESC NULLS LAST
    ) AS rn
    FROM valid
)
SELECT player_id,
       nullif(regexp_replace(trim(nfc_normalize(player_name)), '\s+', ' ', 'g'), '') AS player_name,
       season,
       nullif(upper(trim(league_code)), '') AS league_code,
       team_code, age, height, weight, college, country, draft_year, draft_round, draft_number,
       gp, pts, reb, ast, batch_id, loaded_at
FROM ranked
WHERE rn = 1
