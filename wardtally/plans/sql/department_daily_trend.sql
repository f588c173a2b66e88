WITH grid AS (
    SELECT DISTINCT hour_start::DATE AS stored_date,
        unnest((SELECT list(department) FROM target_departments)) AS department
    FROM every_hour
), counts AS (
    SELECT stored_date, stated_department AS department, count(*) AS counted
    FROM archived
    GROUP BY ALL
)
SELECT stored_date, department, coalesce(counted, 0) AS patients,
    avg(patients) OVER (days ROWS 6 PRECEDING) AS avg_7d,
    patients - lag(patients, 7) OVER days AS week_change,
    week_change / nullif(lag(patients, 7) OVER days, 0) AS week_growth,
    (sum(patients) OVER days)::BIGINT AS cumulative
FROM grid LEFT JOIN counts USING (stored_date, department)
WINDOW days AS (PARTITION BY department ORDER BY stored_date)
