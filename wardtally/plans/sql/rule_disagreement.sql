SELECT stored_date, count(*) AS arrivals,
    count(*) FILTER (window_age <> running_age OR window_wait <> running_wait) AS measure_diffs,
    count(*) FILTER (flag IN ('true', 'false') AND window_flag <> flag) AS status_diffs,
    count(*) FILTER (window_department <> department) AS department_diffs,
    avg(window_wait) AS window_avg_wait, avg(running_wait) AS running_avg_wait,
    avg(window_age) AS window_avg_age, avg(running_age) AS running_avg_age
FROM archived
GROUP BY stored_date
