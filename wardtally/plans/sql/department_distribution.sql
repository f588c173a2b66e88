SELECT department, count(*) AS patients, count(*) / sum(count(*)) OVER () AS share,
    (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS patient_rank,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    discharged / nullif(admitted + discharged, 0) AS discharge_rate,
    avg(running_wait) AS avg_wait, avg(running_age) AS avg_age
FROM archived
GROUP BY department
