WITH loads AS (
    SELECT stored_date, stored_at AS peak_at,
        count(*) OVER (ORDER BY stored_at RANGE INTERVAL 1 HOUR PRECEDING) AS peak_arrivals,
        count(*) OVER (PARTITION BY stored_date) AS day_arrivals
    FROM archived
)
SELECT * FROM loads
QUALIFY row_number() OVER (PARTITION BY stored_date ORDER BY peak_arrivals DESC, peak_at) = 1
