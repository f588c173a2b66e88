SELECT message_id, patient_id, patient_admin_date, patient_age, patient_waittime,
    patient_admission_flag, department_referral,
    coalesce(array_to_string([
        entry.key || '=' || coalesce(entry.value, '')
        FOR entry IN list_sort(map_entries(fields))
        IF entry.key NOT IN ('Patient Id', 'Patient Admin Date', 'Patient Age', 'Patient Waittime',
            'Patient Admission Flag', 'Department Referral', 'stored_at')
    ], '|'), '') AS extra_text,
    stored_at, stored_date
FROM received JOIN decoded_messages USING (message_id)
