SELECT reading_id, total_arrivals AS total_patients, admitted AS admitted_count,
    discharged AS discharged_count
FROM typed_counters
