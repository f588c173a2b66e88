WITH records AS (
    SELECT lower(fields['Patient Admission Flag']) AS flag,
        fields['Department Referral'] AS department,
        TRY_CAST(coalesce(nullif(fields['Patient Age'], ''), '0') AS DOUBLE) AS age,
        TRY_CAST(coalesce(nullif(fields['Patient Waittime'], ''), '0') AS DOUBLE) AS wait,
        isfinite(age) AND isfinite(wait) AS is_valid
    FROM csv_arrivals
)
SELECT unnest(generate_series(1, 9))::INTEGER AS position,
    unnest([
        'Total Arrivals', 'Admitted', 'Not Admitted / Discharged', 'Average Wait Time (min)',
        'Average Age', 'Orthopedics', 'Cardiology', 'Neurology', 'Psychiatry'
    ]) AS metric,
    unnest([
        count(*),
        count(*) FILTER (flag = 'true'),
        count(*) FILTER (flag = 'false'),
        printf('%.2f', coalesce(avg(if(is_valid, wait, 0)), 0))::DOUBLE,
        printf('%.2f', coalesce(avg(if(is_valid, age, 0)), 0))::DOUBLE,
        count(*) FILTER (department = 'Orthopedics'),
        count(*) FILTER (department = 'Cardiology'),
        count(*) FILTER (department = 'Neurology'),
        count(*) FILTER (department = 'Psychiatry')
    ]) AS amount
FROM records
