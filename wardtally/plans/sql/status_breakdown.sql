SELECT reading_id, unnest(['Admitted', 'Not Admitted / Discharged']) AS status, store_id, read_at,
    unnest([admitted, discharged]) AS patients,
    unnest([admitted, discharged]) / nullif(admitted::HUGEINT + discharged, 0) AS share
FROM typed_counters
