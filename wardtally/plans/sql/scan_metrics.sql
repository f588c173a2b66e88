SELECT count(*) AS total_arrivals,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    coalesce(sum(running_age), 0) AS total_age, coalesce(sum(running_wait), 0) AS total_wait
FROM archived
