SELECT unnest([1, 2, 3, 4, 5]) AS position,
    unnest([
        'Total Arrivals', 'Admitted', 'Not Admitted / Discharged', 'Average Wait Time (min)',
        'Average Age'
    ]) AS metric,
    unnest([
        count(*), count(*) FILTER (flag = 'true'), count(*) FILTER (flag = 'false'),
        printf('%.2f', coalesce(avg(running_wait), 0))::DOUBLE,
        printf('%.2f', coalesce(avg(running_age), 0))::DOUBLE
    ]) AS amount
FROM archived
