SELECT file_id, record_no,
    fields['Patient Id'] AS patient_id,
    fields['Patient Admin Date'] AS patient_admin_date,
    fields['Patient Age'] AS patient_age,
    fields['Patient Waittime'] AS patient_waittime,
    fields['Patient Admission Flag'] AS patient_admission_flag,
    fields['Department Referral'] AS department_referral,
    cardinality(fields)::INTEGER AS field_count,
    to_json(fields)::VARCHAR AS payload
FROM csv_arrivals
