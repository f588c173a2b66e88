SELECT stored_date, count(*) AS arrivals, count(DISTINCT patient) AS patients,
    coalesce(sum(len(extra)), 0)::BIGINT AS extra_entries,
    min(archived.stored_at) AS first_stored_at, max(archived.stored_at) AS last_stored_at
FROM archived JOIN arrival_archive USING (archive_id)
GROUP BY stored_date
