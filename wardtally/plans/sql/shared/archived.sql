SELECT id AS archive_id, * FROM all_arrivals WHERE origin = 'archive'
