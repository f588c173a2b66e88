WITH live AS (
    SELECT hour_start, count(*) AS arrivals FROM received GROUP BY ALL
), norms AS (
    SELECT isodow(stored_at) AS weekday, hour(stored_at) AS hour, count(*) / 4 AS norm
    FROM archived
    WHERE stored_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'
    GROUP BY ALL
)
SELECT hour_start, arrivals, coalesce(norm, 0) AS baseline, arrivals / norm AS ratio
FROM live LEFT JOIN norms ON weekday = isodow(hour_start) AND hour = hour(hour_start)
WHERE arrivals >= 5 AND arrivals > 2 * baseline
