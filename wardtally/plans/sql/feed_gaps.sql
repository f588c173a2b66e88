WITH neighbours AS (
    SELECT lag(stored_at) OVER (ORDER BY stored_at) AS gap_start, stored_at AS gap_end
    FROM archived
    QUALIFY gap_end > gap_start + INTERVAL 10 MINUTE
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    count(*) AS arrivals_after
FROM neighbours JOIN archived ON stored_at >= gap_end AND stored_at < gap_end + INTERVAL 10 MINUTE
GROUP BY ALL
