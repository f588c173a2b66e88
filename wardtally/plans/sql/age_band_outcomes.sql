SELECT coalesce(target.department, 'Other') AS department,
    CASE WHEN age BETWEEN 0 AND 120 THEN least(floor(age / 10) * 10, 90) ELSE -1 END::INTEGER
        AS age_band,
    count(*) AS arrivals,
    count(*) FILTER (flag = 'true') AS admitted,
    count(*) FILTER (flag = 'false') AS discharged,
    admitted / nullif(admitted + discharged, 0) AS admission_rate,
    avg(valid_wait) AS avg_wait
FROM archived LEFT JOIN target_departments AS target ON target.department = stated_department
GROUP BY 1, 2
