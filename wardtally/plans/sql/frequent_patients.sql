WITH ranked AS (
    SELECT patient, count(DISTINCT stored_date) AS visit_days, count(*) AS arrivals,
        max(stored_at) AS last_seen,
        row_number() OVER (ORDER BY visit_days DESC, arrivals DESC, patient) AS place
    FROM archived
    WHERE patient IS NOT NULL
    GROUP BY patient
), usual AS (
    SELECT patient, department
    FROM archived
    GROUP BY patient, department
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY count(*) DESC, department) = 1
)
SELECT place::INTEGER AS patient_rank, patient AS patient_id, visit_days, arrivals, last_seen,
    department AS usual_department
FROM ranked JOIN usual USING (patient)
WHERE place <= 100
