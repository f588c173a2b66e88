SELECT archive_id, window_department AS department, stored_at
FROM archived
WHERE window_department IN (SELECT department FROM target_departments)
