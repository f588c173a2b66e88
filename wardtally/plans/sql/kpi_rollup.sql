WITH copies AS (
    SELECT * EXCLUDE (department),
        unnest(['day_department', 'day', 'week', 'department', 'total']) AS grain,
        unnest([
            stored_date::VARCHAR, stored_date::VARCHAR,
            date_trunc('week', stored_date)::DATE::VARCHAR, 'all', 'all'
        ]) AS period,
        unnest([department, '', '', department, '']) AS department
    FROM archived
)
SELECT grain, period, department, count(*) AS arrivals, count(DISTINCT patient) AS patients,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    avg(running_wait) AS avg_wait, avg(running_age) AS avg_age
FROM copies
GROUP BY ALL
