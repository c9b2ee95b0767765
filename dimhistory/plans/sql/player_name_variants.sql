-- Distinct spellings per player: raw, cleaned, case-folded.
WITH n AS (
    SELECT player_id, player_name,
           regexp_replace(trim(nfc_normalize(player_name)), '\s+', ' ', 'g') AS clean
    FROM player_seasons WHERE player_id IS NOT NULL AND player_name IS NOT NULL
)
SELECT player_id, count(DISTINCT player_name) AS raw_variants, count(DISTINCT clean) AS clean_variants,
       count(DISTINCT lower(clean)) AS folded_variants
FROM n GROUP BY player_id HAVING count(DISTINCT player_name) > 1
