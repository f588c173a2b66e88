SELECT message_id, fields['stored_at'] AS claimed, received_at AS stored_at
FROM decoded_messages
WHERE is_arrival
