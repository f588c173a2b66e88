SELECT back.message_id, back.patient_id, back.stored_at AS received_at,
    discharge.stored_at AS discharged_at
FROM received AS back
ASOF JOIN (SELECT patient, stored_at FROM all_arrivals WHERE flag = 'false') AS discharge
    ON discharge.patient = back.patient AND back.stored_at - INTERVAL 1 HOUR > discharge.stored_at
WHERE discharge.stored_at >= back.stored_at - INTERVAL 72 HOUR
