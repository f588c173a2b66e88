SELECT log_partition, count(*) AS messages, sum(strlen(payload))::BIGINT AS payload_bytes
FROM arrival_messages
GROUP BY ALL
