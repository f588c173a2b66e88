WITH steps AS (
    SELECT *,
        log_offset - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) - 1
            AS hole
    FROM arrival_messages
)
SELECT log_partition, count(*) AS messages,
    min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset,
    count(*) FILTER (hole > 0) AS holes,
    coalesce(sum(hole) FILTER (hole > 0), 0)::BIGINT AS missing_offsets,
    coalesce(max(hole) FILTER (hole > 0), 0) AS longest_hole,
    make_timestamp(epoch_us(last(received_at ORDER BY log_offset, message_id))) AS last_received_at
FROM steps
GROUP BY log_partition
