SELECT 'department_counts:' || department AS key, count(*)::DOUBLE AS value
FROM received
GROUP BY ALL
UNION ALL
SELECT unnest(['total_patients', 'admitted_count', 'discharged_count', 'total_age', 'total_wait']),
    unnest([
        count(*), count(*) FILTER (flag = 'true'), count(*) FILTER (flag = 'false'),
        coalesce(sum(running_age), 0), coalesce(sum(running_wait), 0)
    ])
FROM received
HAVING EXISTS (SELECT * FROM arrival_messages)
UNION ALL
SELECT 'documents', count(*) FROM received
