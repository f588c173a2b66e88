SELECT archive_id, archived.patient_id, archived.stored_at,
    count(*) OVER copies AS copies, max(archived.stored_at) OVER copies AS last_stored_at
FROM archived JOIN arrival_archive USING (archive_id)
WINDOW copies AS (
    PARTITION BY six_fields, to_json(extra)::VARCHAR,
        CASE WHEN coalesce(archived.patient_admin_date, '') = '' THEN archive_id END
)
QUALIFY row_number() OVER (copies ORDER BY archived.stored_at, archive_id) = 1
