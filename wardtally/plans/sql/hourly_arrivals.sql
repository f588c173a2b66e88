SELECT hour_start, count(*) AS arrivals FROM archived GROUP BY ALL
