WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY six_fields, origin ORDER BY stored_at, id) AS place
    FROM all_arrivals
    WHERE stored_at >= TIMESTAMP '2024-01-29' AND stored_at < TIMESTAMP '2024-01-31'
)
SELECT origin AS side, id AS source_id, patient_id, stored_at AS seen_at
FROM numbered
QUALIFY count(*) OVER (PARTITION BY six_fields, place) = 1
