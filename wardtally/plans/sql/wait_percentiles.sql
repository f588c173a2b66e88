WITH days AS (
    SELECT stored_date, department, count(*) AS waits,
        list(valid_wait ORDER BY valid_wait) AS rising, count(*) FILTER (valid_wait <= 30) AS short
    FROM archived
    WHERE valid_wait IS NOT NULL
    GROUP BY ALL
)
SELECT stored_date, department, waits, rising[(50 * waits + 99) // 100] AS p50,
    rising[(90 * waits + 99) // 100] AS p90, rising[(99 * waits + 99) // 100] AS p99,
    rising[waits] AS max_wait, short / waits AS within_30
FROM days
