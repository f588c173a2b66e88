WITH headers AS (
    SELECT file_id, list(stripped) AS names FROM csv_cells WHERE record_no = 0 GROUP BY ALL
), widths AS (
    SELECT file_id, record_no, count(*) AS cells FROM csv_cells WHERE record_no > 0 GROUP BY ALL
), counts AS (
    SELECT file_id, count(*) AS total,
        count(*) FILTER (cells < len(names)) AS short, count(*) FILTER (cells > len(names)) AS long
    FROM widths JOIN headers USING (file_id)
    GROUP BY file_id
)
SELECT file_id, starts_with(file_text, chr(65279)) AS has_bom,
    coalesce(len(names), 0)::INTEGER AS header_cells,
    coalesce(len(names) - len(list_distinct(names)), 0)::INTEGER AS colliding_names,
    coalesce(array_to_string(list_sort([
        name
        FOR name IN ['Patient Id', 'Patient Admin Date', 'Patient Age', 'Patient Waittime',
            'Patient Admission Flag', 'Department Referral']
        IF NOT list_contains(coalesce(names, []), name)
    ]), '|'), '') AS missing_fields,
    coalesce(total, 0) AS records,
    coalesce(short, 0) AS short_records,
    coalesce(long, 0) AS long_records,
    nullif(first(file_id) OVER (PARTITION BY file_text ORDER BY loaded_at, file_id), file_id)
        AS copy_of
FROM arrival_files LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
