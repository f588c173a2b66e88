SELECT count(*) AS total_arrivals,
    count(*) FILTER (lower(fields['Patient Admission Flag']) = 'true') AS admitted,
    count(*) FILTER (lower(fields['Patient Admission Flag']) = 'false') AS discharged,
    avg(coalesce(TRY_CAST(fields['Patient Waittime'] AS DOUBLE), 0)) AS avg_wait,
    avg(coalesce(TRY_CAST(fields['Patient Age'] AS DOUBLE), 0)) AS avg_age,
    count(*) FILTER (fields['Department Referral'] = 'Orthopedics') AS orthopedics,
    count(*) FILTER (fields['Department Referral'] = 'Cardiology') AS cardiology,
    count(*) FILTER (fields['Department Referral'] = 'Neurology') AS neurology,
    count(*) FILTER (fields['Department Referral'] = 'Psychiatry') AS psychiatry
FROM csv_arrivals
WHERE loaded_at >= (
    SELECT make_timestamp(epoch_us(max(loaded_at))) - INTERVAL 1 HOUR FROM arrival_files
)
HAVING count(*) > 0
