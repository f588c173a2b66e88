SELECT archive_id, patient_id, patient_admin_date AS admin_date, window_age AS age,
    window_wait AS wait_time, window_flag AS admission_flag, window_department AS department,
    stored_at
FROM archived
