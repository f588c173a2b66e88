-- Every reading with its counters as numbers, and which of the five are unreadable.
WITH parsed AS (
    SELECT *,
        [total_patients, admitted_count, discharged_count, total_age, total_wait] AS texts,
        list_transform(texts, lambda text: CASE
            WHEN text IS NULL THEN 0
            WHEN isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE)
        END) AS numbers
    FROM counter_readings
), typed AS (
    SELECT reading_id, store_id, make_timestamp(epoch_us(read_at)) AS read_at,
        coalesce(TRY_CAST(trunc(numbers[1]) AS BIGINT), 0) AS total_arrivals,
        coalesce(TRY_CAST(trunc(numbers[2]) AS BIGINT), 0) AS admitted,
        coalesce(TRY_CAST(trunc(numbers[3]) AS BIGINT), 0) AS discharged,
        coalesce(numbers[4], 0) AS total_age,
        coalesce(numbers[5], 0) AS total_wait,
        list_transform(numbers, lambda number: number IS NULL) AS unreadable
    FROM parsed
)
SELECT *,
    CASE WHEN total_arrivals > 0 THEN total_wait / total_arrivals ELSE 0 END AS avg_wait,
    CASE WHEN total_arrivals > 0 THEN total_age / total_arrivals ELSE 0 END AS avg_age,
    row_number() OVER (PARTITION BY store_id ORDER BY read_at DESC, reading_id DESC) = 1
        AS is_latest
FROM typed
