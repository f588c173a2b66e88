WITH arrivals AS (
    SELECT received_at::DATE AS received_date, kinds,
        count(*) OVER (PARTITION BY received_date) AS day_total
    FROM decoded_messages
    WHERE is_arrival
), entries AS (
    SELECT received_date, day_total,
        unnest(map_keys(kinds)) AS field_name, unnest(map_values(kinds)) AS kind
    FROM arrivals
), counts AS (
    SELECT received_date, field_name,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number'
        END AS json_type,
        count(*) AS messages, count(*) / max(day_total) AS share
    FROM entries
    GROUP BY ALL
)
SELECT *,
    field_name IN ('Patient Id', 'Patient Admin Date', 'Patient Age', 'Patient Waittime',
        'Patient Admission Flag', 'Department Referral') AS is_known,
    received_date = min(received_date) OVER (PARTITION BY field_name) AS is_new
FROM counts
