SELECT department, count(*) AS patients,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    sum(running_age) AS total_age, sum(running_wait) AS total_wait,
    count(*) FILTER (NOT measures_valid) AS warned,
    count(*) AS archived
FROM received
GROUP BY ALL
