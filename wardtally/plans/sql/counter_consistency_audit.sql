WITH departments AS (
    SELECT reading_id, sum(patients) AS counted, count(*) FILTER (is_unreadable) AS garbled
    FROM department_counters
    GROUP BY ALL
), checked AS (
    SELECT *, len(list_filter(unreadable, lambda bad: bad)) + coalesce(garbled, 0) AS bad_counters
    FROM typed_counters LEFT JOIN departments USING (reading_id)
)
SELECT reading_id, 'unreadable' AS problem, store_id, read_at, bad_counters AS excess
FROM checked
WHERE bad_counters > 0
UNION ALL
SELECT reading_id, 'status_over_total', store_id, read_at, admitted + discharged - total_arrivals
FROM checked
WHERE bad_counters = 0 AND admitted + discharged > total_arrivals
UNION ALL
SELECT reading_id, 'department_mismatch', store_id, read_at,
    (coalesce(counted, 0) - total_arrivals)::BIGINT
FROM checked
WHERE bad_counters = 0 AND coalesce(counted, 0) <> total_arrivals
