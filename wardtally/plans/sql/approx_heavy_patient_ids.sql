SELECT patient AS patient_id, count(*) AS estimated_arrivals,
    (sum(count(*)) OVER ())::BIGINT AS total_arrivals
FROM archived
WHERE patient IS NOT NULL
GROUP BY patient
QUALIFY estimated_arrivals * 500 >= total_arrivals
