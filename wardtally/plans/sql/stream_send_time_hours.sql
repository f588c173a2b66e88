SELECT date_trunc('hour', sent_at) AS hour_start,
    count(*) FILTER (stored_at BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR) AS on_time,
    count(*) FILTER (stored_at > sent_at + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (stored_at < sent_at) AS ahead
FROM received
WHERE sent_at IS NOT NULL
GROUP BY 1
