SELECT coalesce(sum(running_age), 0) AS total_age, coalesce(sum(running_wait), 0) AS total_wait
FROM received
