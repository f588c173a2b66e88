SELECT stored_date, stated_department AS department,
    (row_number() OVER (
        PARTITION BY stored_date, stated_department ORDER BY valid_wait DESC, stored_at, archive_id
    ))::INTEGER AS wait_rank,
    archive_id, patient_id, valid_wait AS wait_time
FROM archived
WHERE valid_wait IS NOT NULL AND stated_department IN (SELECT department FROM target_departments)
QUALIFY wait_rank <= 5
