SELECT archive_id, patient_age, patient_waittime, window_age AS age, window_wait AS wait_time
FROM archived
