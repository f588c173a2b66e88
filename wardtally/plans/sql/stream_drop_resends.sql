WITH marked AS (
    SELECT message_id, received_at, payload, coalesce(
        received_at > INTERVAL 10 MINUTE
            + lag(received_at) OVER (PARTITION BY payload ORDER BY received_at, message_id),
        true
    ) AS is_kept
    FROM decoded_messages
    WHERE is_arrival
), bursts AS (
    SELECT *,
        count_if(is_kept) OVER (PARTITION BY payload ORDER BY received_at, message_id) AS burst
    FROM marked
)
SELECT max(message_id) FILTER (is_kept) AS message_id, min(received_at) AS received_at,
    count(*) - 1 AS resends
FROM bursts
GROUP BY payload, burst
