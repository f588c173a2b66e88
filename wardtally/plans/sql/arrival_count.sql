SELECT count(*) AS total_arrivals FROM arrival_archive
