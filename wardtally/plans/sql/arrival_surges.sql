WITH compared AS (
    SELECT *, median(arrivals) OVER week_before AS usual, count(*) OVER week_before AS days
    FROM every_hour
    WINDOW week_before AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
), surging AS (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS run
    FROM compared
    WHERE days = 7 AND arrivals >= 5 AND arrivals > 2 * usual
)
SELECT min(hour_start) AS surge_start, max(hour_start) + INTERVAL 1 HOUR AS surge_end,
    sum(surging.arrivals)::BIGINT AS arrivals, sum(usual)::BIGINT AS usual_arrivals,
    max(surging.arrivals) AS peak_arrivals
FROM surging
GROUP BY run
