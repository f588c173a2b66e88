WITH stores AS (
    SELECT *, printf('%.2f', avg_wait) AS wait, printf('%.2f', avg_age) AS age
    FROM typed_counters
    WHERE is_latest
)
SELECT store_id, panel, position, label, amount, shown
FROM stores, LATERAL (VALUES
    ('tiles', 1, 'Total Arrivals', total_arrivals::DOUBLE, total_arrivals::VARCHAR),
    ('tiles', 2, 'Not Admitted / Discharged', discharged, discharged::VARCHAR),
    ('tiles', 3, 'Average Wait Time', wait::DOUBLE, wait || ' min'),
    ('tiles', 4, 'Average Age', age::DOUBLE, age || ' yrs'),
    ('status', 1, 'Admitted', admitted, NULL),
    ('status', 2, 'Not Admitted / Discharged', discharged, NULL),
    ('summary', 1, 'Total Arrivals', total_arrivals, NULL),
    ('summary', 2, 'Admitted', admitted, NULL),
    ('summary', 3, 'Not Admitted / Discharged', discharged, NULL),
    ('summary', 4, 'Average Wait Time (min)', wait::DOUBLE, NULL),
    ('summary', 5, 'Average Age', age::DOUBLE, NULL)
) AS fixed(panel, position, label, amount, shown)
UNION ALL
SELECT store_id, 'departments', position, department, coalesce(patients, 0), NULL
FROM (
    SELECT store_id, reading_id, unnest([1, 2, 3, 4]) AS position,
        unnest(['Orthopedics', 'Cardiology', 'Neurology', 'Psychiatry']) AS department
    FROM stores
) LEFT JOIN department_counters USING (reading_id, department)
