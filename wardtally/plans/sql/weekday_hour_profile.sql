SELECT isodow(hour_start)::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour_of_day,
    count(*) AS hours_seen, sum(every_hour.arrivals)::BIGINT AS arrivals,
    avg(every_hour.arrivals) AS mean_arrivals, median(every_hour.arrivals) AS median_arrivals,
    max(every_hour.arrivals) AS max_arrivals
FROM every_hour
GROUP BY ALL
