WITH ticks AS (
    SELECT site, stored_at, wait, unnest(generate_series(
        hour_start, stored_at + to_minutes(ceil(wait)::BIGINT), INTERVAL 15 MINUTE
    )) AS census_at
    FROM archived
    WHERE wait > 0 AND wait <= 1440
)
SELECT site, census_at, count(*) AS waiting, min(stored_at) AS earliest_arrival
FROM ticks
WHERE census_at >= stored_at AND (epoch_us(census_at) - epoch_us(stored_at)) / 6e7 < wait
GROUP BY ALL
