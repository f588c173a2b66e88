SELECT archive_id, patient_id, patient_admin_date, patient_age, patient_waittime,
    patient_admission_flag, department_referral, stored_at
FROM archived
WHERE stored_at >= TIMESTAMP '2024-01-30 23:00:00'
