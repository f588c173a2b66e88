SELECT origin, id AS source_id, patient_id, patient_admin_date, patient_age, patient_waittime,
    patient_admission_flag, department_referral, stored_at
FROM all_arrivals
QUALIFY origin = 'archive'
    OR row_number() OVER (PARTITION BY six_fields ORDER BY origin, stored_at, id) = 1
