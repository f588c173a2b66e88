SELECT department, count(*) AS patients FROM received GROUP BY ALL
