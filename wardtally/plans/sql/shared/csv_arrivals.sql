-- Every record as the loader publishes it.
SELECT file_id, loaded_at, record_no,
    map_from_entries(list((field_name, published) ORDER BY cell_no)) AS fields
FROM csv_fields
GROUP BY ALL
