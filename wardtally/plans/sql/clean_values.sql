SELECT file_id, record_no, field_name, field_text FROM csv_fields
