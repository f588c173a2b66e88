SELECT window_department AS department, count(*) AS patients
FROM archived
WHERE window_department IN (SELECT department FROM target_departments)
GROUP BY ALL
