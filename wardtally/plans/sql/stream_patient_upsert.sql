SELECT patient_id, count(*) OVER visits AS arrivals, min(stored_at) OVER visits AS first_seen,
    stored_at AS last_seen, message_id AS last_message_id, department AS last_department,
    CASE flag WHEN 'true' THEN 'admitted' WHEN 'false' THEN 'discharged' ELSE 'unknown' END
        AS last_status
FROM received
WHERE patient IS NOT NULL
WINDOW visits AS (PARTITION BY patient_id)
QUALIFY row_number() OVER (visits ORDER BY stored_at DESC, message_id DESC) = 1
