-- Lines more than seven days late, with the delay in seconds.
SELECT *, CAST(date_diff('second', event_time, ingested_at) AS BIGINT) AS delay_seconds
FROM ({game_lines}) WHERE ingested_at > event_time + INTERVAL 7 DAY
