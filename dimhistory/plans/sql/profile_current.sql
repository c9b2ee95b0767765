-- Latest change per player, deletes removed.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY updated_at DESC, change_id DESC) AS rn
           FROM player_profiles)
SELECT player_id, player_name, birth_date, height, weight_lb, college, country, draft_year, draft_number,
       updated_at, change_id
FROM r WHERE rn = 1 AND op <> 'D'
