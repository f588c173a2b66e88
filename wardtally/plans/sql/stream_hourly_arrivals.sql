SELECT date_trunc('hour', received_at) AS hour_start, count(*) FILTER (is_arrival) AS arrivals,
    count(DISTINCT nullif(fields['Patient Id'], '')) AS patients,
    count(*) FILTER (NOT is_arrival) AS rejected
FROM decoded_messages
GROUP BY ALL
