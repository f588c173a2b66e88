SELECT message_id, is_arrival, patient_id, patient_admin_date, patient_age, patient_waittime,
    patient_admission_flag, department_referral,
    len(list_filter(map_keys(fields), lambda name: name NOT IN (
        'Patient Id', 'Patient Admin Date', 'Patient Age', 'Patient Waittime',
        'Patient Admission Flag', 'Department Referral', 'stored_at'
    )))::INTEGER AS extra_fields
FROM decoded_messages LEFT JOIN received USING (message_id)
