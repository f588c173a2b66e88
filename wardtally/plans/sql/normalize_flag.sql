SELECT patient_admission_flag, count(*) AS arrivals, window_flag, flag AS running_flag
FROM archived
GROUP BY ALL
