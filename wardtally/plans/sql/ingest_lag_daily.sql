WITH lags AS (
    SELECT stored_date, (epoch_us(stored_at) - epoch_us(sent_at)) / 1e6 AS seconds FROM archived
), days AS (
    SELECT stored_date, count(*) AS arrivals, count(seconds) AS dated,
        count(*) FILTER (seconds < 0) AS ahead, count(*) FILTER (seconds > 3600) AS late,
        list(seconds ORDER BY seconds) FILTER (seconds IS NOT NULL) AS rising
    FROM lags
    GROUP BY stored_date
)
SELECT * EXCLUDE (rising), rising[(50 * dated + 99) // 100] AS median_lag,
    rising[(95 * dated + 99) // 100] AS p95_lag, rising[dated] AS max_lag
FROM days
