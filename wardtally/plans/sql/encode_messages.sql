SELECT file_id, record_no, count(*)::INTEGER AS field_count,
    to_json(map_from_entries(list((field_name, field_text) ORDER BY cell_no)))::VARCHAR AS payload
FROM csv_fields
GROUP BY file_id, record_no
