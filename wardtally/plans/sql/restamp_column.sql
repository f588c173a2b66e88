SELECT file_id, record_no,
    max(field_text) FILTER (field_name = 'Patient Admin Date') AS exported,
    max(published) FILTER (field_name = 'Patient Admin Date') AS restamped
FROM csv_fields
GROUP BY ALL
