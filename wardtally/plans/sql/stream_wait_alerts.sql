SELECT site, hour_start, count(valid_wait) AS waits, avg(valid_wait) AS avg_wait,
    max(valid_wait) AS max_wait
FROM received
GROUP BY ALL
HAVING avg_wait > 60
