-- The 2005 snapshot's state.
SELECT player_id, scoring_class, isactive FROM ({player_snapshots}) WHERE current_season = 2005
