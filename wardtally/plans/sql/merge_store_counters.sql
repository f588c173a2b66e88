WITH counts AS (
    SELECT department, count(*) AS stores, sum(patients)::BIGINT AS counted
    FROM department_counters JOIN typed_counters USING (reading_id)
    WHERE is_latest
    GROUP BY ALL
)
SELECT department, list_position IS NOT NULL AS is_target, coalesce(stores, 0) AS stores,
    coalesce(counted, 0) AS patients, patients / nullif(sum(counted) OVER (), 0) AS share
FROM counts FULL JOIN target_departments USING (department)
