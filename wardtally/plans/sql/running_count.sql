SELECT count(*) AS total_arrivals FROM received
