SELECT archive_id, window_department AS department,
    row_number() OVER (PARTITION BY window_department ORDER BY stored_at, archive_id) AS queue_no,
    patient_id, window_wait AS wait_time, stored_at
FROM archived
WHERE stored_at >= TIMESTAMP '2024-01-30 23:00:00'
    AND window_department IN (SELECT department FROM target_departments)
