SELECT message_id, patient_id, patient_age AS raw_age, patient_waittime AS raw_wait,
    coalesce(patient_age, '') <> '' AND NOT coalesce(isfinite(age), false) AS bad_age,
    coalesce(patient_waittime, '') <> '' AND NOT coalesce(isfinite(wait), false) AS bad_wait
FROM received
WHERE NOT measures_valid
