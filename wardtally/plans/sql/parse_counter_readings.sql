SELECT * EXCLUDE (unreadable, is_latest),
    printf('%.2f min', avg_wait) AS wait_text, printf('%.2f yrs', avg_age) AS age_text
FROM typed_counters
