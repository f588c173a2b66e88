SELECT 'department_counts' AS counter_name, department, count(*)::DOUBLE AS amount
FROM archived
GROUP BY department
UNION ALL
SELECT unnest(['total_patients', 'admitted_count', 'discharged_count', 'total_age', 'total_wait']),
    '',
    unnest([
        count(*), count(*) FILTER (flag = 'true'), count(*) FILTER (flag = 'false'),
        coalesce(sum(running_age), 0), coalesce(sum(running_wait), 0)
    ])
FROM archived
