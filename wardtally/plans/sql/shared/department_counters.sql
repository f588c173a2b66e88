-- The last count of each department in each reading.
WITH entries AS (
    SELECT reading_id, unnest(department_counts) AS entry,
        generate_subscripts(department_counts, 1) AS place
    FROM counter_readings
)
SELECT reading_id, entry.department,
    coalesce(TRY_CAST(trunc(TRY_CAST(entry.patients AS DOUBLE)) AS BIGINT), 0) AS patients,
    entry.patients IS NOT NULL
        AND NOT coalesce(isfinite(TRY_CAST(entry.patients AS DOUBLE)), false) AS is_unreadable
FROM entries
WHERE entry.department IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY reading_id, entry.department)
