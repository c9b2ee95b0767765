-- Equal to the full load.
{player_snapshots}
