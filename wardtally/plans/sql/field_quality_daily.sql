WITH cells AS (
    SELECT stored_date, field_name, raw,
        regexp_replace(raw, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS text
    FROM archived UNPIVOT INCLUDE NULLS (raw FOR field_name IN (
        patient_id, patient_admin_date, patient_age, patient_waittime, patient_admission_flag,
        department_referral
    ))
), judged AS (
    SELECT *, coalesce(CASE
        WHEN field_name IN ('patient_age', 'patient_waittime')
            THEN isfinite(TRY_CAST(text AS DOUBLE)) AND TRY_CAST(text AS DOUBLE) >= 0
        WHEN field_name = 'patient_admission_flag' THEN lower(text) IN ('true', 'false')
        WHEN field_name = 'patient_admin_date'
            THEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                AND text NOT LIKE '0000%' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
        ELSE true
    END, false) AS is_valid
    FROM cells
)
SELECT stored_date, field_name,
    count(*) FILTER (raw IS NULL) AS null_values,
    count(*) FILTER (text = '') AS blank_values,
    count(*) FILTER (text <> '' AND is_valid) AS valid_values,
    count(*) FILTER (text <> '' AND NOT is_valid) AS invalid_values,
    count(*) FILTER (text <> '' AND text <> raw) AS padded_values,
    count(DISTINCT raw) AS distinct_values
FROM judged
GROUP BY ALL
