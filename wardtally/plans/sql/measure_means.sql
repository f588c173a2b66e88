SELECT stored_date, avg(window_wait) AS avg_wait, avg(window_age) AS avg_age
FROM archived
GROUP BY ALL
