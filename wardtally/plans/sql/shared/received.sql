SELECT id AS message_id, * FROM all_arrivals WHERE origin = 'topic'
