SELECT archive_id, running_age AS age, running_wait AS wait_time, measures_valid FROM archived
