-- Snapshots on a player-by-season grid: each grid cell aggregates the facts
-- at or before its season.
WITH facts AS ({season_facts}),
firsts AS (SELECT player_id, min(season) AS first_season FROM facts GROUP BY player_id),
grid AS (
    SELECT f.player_id, s.current_season
    FROM firsts f, generate_series(1996, 2022) AS s(current_season)
    WHERE s.current_season >= f.first_season
),
agg AS (
    SELECT g.player_id, g.current_season,
           arg_max(f.player_name, f.season) FILTER (WHERE f.player_name IS NOT NULL) AS player_name,
           arg_max(f.height, f.season) FILTER (WHERE f.height IS NOT NULL) AS height,
           arg_max(f.college, f.season) FILTER (WHERE f.college IS NOT NULL) AS college,
           arg_max(f.country, f.season) FILTER (WHERE f.country IS NOT NULL) AS country,
           arg_max(f.draft_year, f.season) FILTER (WHERE f.draft_year IS NOT NULL) AS draft_year,
           arg_max(f.draft_number, f.season) FILTER (WHERE f.draft_number IS NOT NULL) AS draft_number,
           list({'season': f.season, 'gp': f.gp, 'pts': f.pts, 'reb': f.reb, 'ast': f.ast} ORDER BY f.season) AS season_stats,
           max(f.season) AS last_season
    FROM grid g JOIN facts f ON f.player_id = g.player_id AND f.season <= g.current_season
    GROUP BY g.player_id, g.current_season
)
SELECT a.player_id, a.current_season, a.player_name, a.height, a.college, a.country,
       a.draft_year, a.draft_number, a.season_stats,
       CASE WHEN l.pts > 20 THEN 'star' WHEN l.pts > 15 THEN 'good'
            WHEN l.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(a.current_season - a.last_season AS INTEGER) AS years_since_last_played,
       a.current_season = a.last_season AS isactive
FROM agg a JOIN facts l ON l.player_id = a.player_id AND l.season = a.last_season
