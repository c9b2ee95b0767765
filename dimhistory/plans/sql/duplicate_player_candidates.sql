-- Pairs sharing a folded name and a birth date.
WITH c AS ({profile_current}),
k AS (SELECT player_id, lower(regexp_replace(trim(nfc_normalize(player_name)), '\s+', ' ', 'g')) AS name_key, birth_date
      FROM c WHERE player_name IS NOT NULL AND birth_date IS NOT NULL)
SELECT a.player_id AS player_id_a, b.player_id AS player_id_b, a.name_key, a.birth_date
FROM k a JOIN k b ON a.name_key = b.name_key AND a.birth_date = b.birth_date AND a.player_id < b.player_id
WHERE a.name_key <> ''
