SELECT reading_id, avg_wait, avg_age FROM typed_counters
