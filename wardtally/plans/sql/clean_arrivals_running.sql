SELECT message_id, patient_id, running_age AS age, running_wait AS wait_time, measures_valid,
    flag AS admission_flag, department, stored_at
FROM received
