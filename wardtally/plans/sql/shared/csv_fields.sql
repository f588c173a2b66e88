-- Every field of every record, cleaned, as exported and as published.
WITH names AS (
    SELECT file_id, stripped AS field_name, max(cell_no) AS cell_no
    FROM csv_cells
    WHERE record_no = 0
    GROUP BY ALL
), records AS (
    SELECT DISTINCT file_id, loaded_at, record_no FROM csv_cells WHERE record_no > 0
)
SELECT file_id, records.loaded_at, record_no, cell_no, field_name,
    coalesce(stripped, 'None') AS field_text,
    CASE WHEN field_name = 'Patient Admin Date'
        THEN strftime(records.loaded_at, '%Y-%m-%d %H:%M:%S') ELSE field_text END AS published
FROM records
JOIN names USING (file_id)
LEFT JOIN csv_cells USING (file_id, record_no, cell_no)
