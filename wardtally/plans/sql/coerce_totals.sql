SELECT reading_id, total_age, total_wait FROM typed_counters
