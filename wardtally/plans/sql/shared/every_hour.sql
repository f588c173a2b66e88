-- The archive's arrivals for each hour from its first to its last.
WITH hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM archived
)
SELECT hour_start, count(archive_id) AS arrivals
FROM hours LEFT JOIN archived USING (hour_start)
GROUP BY ALL
