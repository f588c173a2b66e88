SELECT count(*) FILTER (window_flag = 'true') AS admitted,
    count(*) FILTER (window_flag = 'false') AS discharged
FROM archived
