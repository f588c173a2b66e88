SELECT to_json(fields)::VARCHAR AS payload FROM csv_arrivals
