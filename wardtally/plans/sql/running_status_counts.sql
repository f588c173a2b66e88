SELECT count(*) FILTER (flag = 'true') AS admitted, count(*) FILTER (flag = 'false') AS discharged
FROM received
