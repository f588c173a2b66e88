WITH grid AS (
    SELECT hour_start, arrivals,
        unnest((SELECT list(target_departments) FROM target_departments), recursive := true)
    FROM every_hour
), counts AS (
    SELECT hour_start, stated_department AS department, count(*) AS counted
    FROM archived
    GROUP BY ALL
)
SELECT hour_start, department, list_position AS position, coalesce(counted, 0) AS patients,
    (sum(patients) OVER (PARTITION BY department, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS patients_today,
    patients / nullif(arrivals, 0) AS share
FROM grid LEFT JOIN counts USING (hour_start, department)
