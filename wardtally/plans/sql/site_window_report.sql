SELECT site, count(*) AS total_arrivals,
    count(*) FILTER (window_flag = 'true') AS admitted,
    count(*) FILTER (window_flag = 'false') AS discharged,
    avg(window_wait) AS avg_wait, avg(window_age) AS avg_age,
    count(*) FILTER (window_department = 'Orthopedics') AS orthopedics,
    count(*) FILTER (window_department = 'Cardiology') AS cardiology,
    count(*) FILTER (window_department = 'Neurology') AS neurology,
    count(*) FILTER (window_department = 'Psychiatry') AS psychiatry
FROM archived
WHERE stored_at >= TIMESTAMP '2024-01-30 23:00:00'
GROUP BY site
