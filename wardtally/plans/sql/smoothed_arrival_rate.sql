WITH RECURSIVE counts AS MATERIALIZED (
    SELECT site, hour_start, count(*) AS arrivals FROM archived GROUP BY ALL
), levels AS (
    SELECT site, min(hour_start) AS hour_start, arg_min(arrivals, hour_start) AS arrivals,
        arg_min(arrivals, hour_start)::DOUBLE AS smoothed, NULL::DOUBLE AS expected,
        max(hour_start) AS last_hour
    FROM counts
    GROUP BY site
    UNION ALL
    SELECT levels.site, levels.hour_start + INTERVAL 1 HOUR, coalesce(counts.arrivals, 0),
        0.1::DOUBLE * coalesce(counts.arrivals, 0) + 0.9::DOUBLE * smoothed, smoothed, last_hour
    FROM levels
    LEFT JOIN counts
        ON counts.site = levels.site AND counts.hour_start = levels.hour_start + INTERVAL 1 HOUR
    WHERE levels.hour_start < last_hour
)
SELECT * EXCLUDE (last_hour) FROM levels
