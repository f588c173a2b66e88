SELECT hour_start, department, count(*) AS patients,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    sum(running_age) AS total_age, sum(running_wait) AS total_wait
FROM all_arrivals
WHERE (origin = 'archive') = (stored_at < TIMESTAMP '2024-01-30 12:30:00')
GROUP BY ALL
