-- Versions opened by changes whose image differs from the previous change's.
WITH c AS (SELECT DISTINCT * FROM player_profiles),
l AS (SELECT *,
             lag(op) OVER w AS p_op,
             (lag(player_name) OVER w IS DISTINCT FROM player_name OR lag(birth_date) OVER w IS DISTINCT FROM birth_date
              OR lag(height) OVER w IS DISTINCT FROM height OR lag(weight_lb) OVER w IS DISTINCT FROM weight_lb
              OR lag(college) OVER w IS DISTINCT FROM college OR lag(country) OVER w IS DISTINCT FROM country
              OR lag(draft_year) OVER w IS DISTINCT FROM draft_year
              OR lag(draft_number) OVER w IS DISTINCT FROM draft_number) AS changed
      FROM c WINDOW w AS (PARTITION BY player_id ORDER BY updated_at, change_id)),
o AS (SELECT *, op <> 'D' AND (p_op IS NULL OR p_op = 'D' OR changed) AS opens FROM l),
e AS (SELECT *, (SELECT min(x.updated_at) FROM o x WHERE x.player_id = o.player_id
                   AND (x.updated_at, x.change_id) > (o.updated_at, o.change_id) AND (x.op = 'D' OR x.opens)) AS valid_to
      FROM o)
SELECT player_id, player_name, birth_date, height, weight_lb, college, country, draft_year, draft_number,
       updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM e WHERE opens AND (valid_to IS NULL OR valid_to <> updated_at)
