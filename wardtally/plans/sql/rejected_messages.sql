SELECT message_id, log_partition, log_offset, received_at,
    CASE
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN is_json THEN 'not_object'
        ELSE 'malformed'
    END AS reason,
    payload
FROM decoded_messages
WHERE NOT is_arrival
