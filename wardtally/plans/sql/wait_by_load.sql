WITH loads AS (
    SELECT site, valid_wait, count(*) OVER (
        PARTITION BY site ORDER BY epoch_us(stored_at)
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING
    ) AS crowd
    FROM archived
)
SELECT site, if(crowd = 0, 0, pow(2, floor(log2(greatest(crowd, 1)))))::BIGINT AS load_band,
    count(*) AS arrivals, count(valid_wait) AS waits, avg(valid_wait) AS avg_wait
FROM loads
GROUP BY ALL
