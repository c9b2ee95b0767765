-- Rows of version 2021 that end at 2021.
SELECT * FROM ({players_scd}) WHERE end_season = 2021
