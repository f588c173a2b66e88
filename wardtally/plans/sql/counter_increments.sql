WITH steps AS (
    SELECT *, lag(total_arrivals) OVER store AS total_before,
        lag(admitted) OVER store AS admitted_before,
        lag(discharged) OVER store AS discharged_before,
        total_arrivals < total_before AS is_reset
    FROM typed_counters
    WHERE NOT (unreadable[1] OR unreadable[2] OR unreadable[3])
    WINDOW store AS (PARTITION BY store_id ORDER BY read_at, reading_id)
)
SELECT store_id, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
    count(*) FILTER (is_reset) AS resets,
    sum(total_arrivals - if(is_reset, 0, total_before))::BIGINT AS arrivals,
    sum(admitted - if(is_reset, 0, admitted_before))::BIGINT AS admitted,
    sum(discharged - if(is_reset, 0, discharged_before))::BIGINT AS discharged
FROM steps
WHERE total_before IS NOT NULL
GROUP BY ALL
