WITH RECURSIVE visits AS MATERIALIZED (
    SELECT patient, stored_at, flag FROM archived WHERE patient IS NOT NULL
), openings AS (
    SELECT patient, 1 AS episode_no, min(stored_at) AS opened_at FROM visits GROUP BY patient
    UNION ALL
    SELECT patient, episode_no + 1, min(stored_at)
    FROM openings JOIN visits USING (patient)
    WHERE stored_at > opened_at + INTERVAL 72 HOUR
    GROUP BY patient, episode_no
)
SELECT patient AS patient_id, episode_no, opened_at, max(stored_at) AS last_at,
    count(*) AS arrivals, bool_or(flag IS NOT DISTINCT FROM 'true') AS any_admitted
FROM openings JOIN visits USING (patient)
WHERE stored_at BETWEEN opened_at AND opened_at + INTERVAL 72 HOUR
GROUP BY ALL
