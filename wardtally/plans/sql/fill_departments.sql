SELECT list_position AS position, target.department,
    (
        SELECT count(*) FROM archived
        WHERE window_department = target.department AND stored_at >= TIMESTAMP '2024-01-30 23:00:00'
    ) AS last_hour_patients,
    (
        SELECT count(*) FROM archived WHERE archived.department = target.department
    ) AS all_time_patients
FROM target_departments AS target
