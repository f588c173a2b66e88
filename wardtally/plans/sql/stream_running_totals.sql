SELECT count(*) AS total_arrivals,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    coalesce(sum(running_age), 0) AS total_age, coalesce(sum(running_wait), 0) AS total_wait,
    coalesce(avg(running_age), 0) AS avg_age, coalesce(avg(running_wait), 0) AS avg_wait
FROM all_arrivals
WHERE (origin = 'archive') = (stored_at < TIMESTAMP '2024-01-30 12:30:00')
