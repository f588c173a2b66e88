SELECT *, arrivals - lag(arrivals) OVER (ORDER BY hour_start) AS change FROM every_hour
