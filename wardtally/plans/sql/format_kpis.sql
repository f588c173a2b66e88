SELECT reading_id,
    printf('%.2f minutes', avg_wait) AS wait_text, printf('%.2f', avg_wait)::DOUBLE AS rounded_wait,
    printf('%.2f years', avg_age) AS age_text, printf('%.2f', avg_age)::DOUBLE AS rounded_age
FROM typed_counters
