WITH moments AS (
    SELECT patient, stored_at, archive_id, flag IS NOT DISTINCT FROM 'true' AS admitted
    FROM archived
    WHERE patient IS NOT NULL
    QUALIFY archive_id = min(archive_id) OVER (PARTITION BY patient, stored_at)
), matched AS (
    SELECT left_at.archive_id, left_at.patient_id, left_at.stored_at,
        CASE WHEN back.stored_at <= left_at.stored_at + INTERVAL 72 HOUR THEN back END AS back
    FROM (SELECT * FROM archived WHERE patient IS NOT NULL AND flag = 'false') AS left_at
    ASOF LEFT JOIN moments AS back
        ON back.patient = left_at.patient AND left_at.stored_at + INTERVAL 1 HOUR < back.stored_at
)
SELECT archive_id, patient_id, stored_at, back.archive_id AS return_id,
    (epoch_us(back.stored_at) - epoch_us(stored_at)) / 3.6e9 AS hours_to_return,
    back.admitted AS return_admitted
FROM matched
