-- The arrivals of the archive and of the topic, as the window and the running rules read them.
WITH raw AS (
    SELECT 'archive' AS origin, archive_id AS id, patient_id, patient_admin_date, patient_age,
        patient_waittime, patient_admission_flag, department_referral,
        list_filter(extra, lambda e: e.field_name = 'Site')[-1].field_text AS raw_site,
        make_timestamp(epoch_us(stored_at)) AS stored_at
    FROM arrival_archive
    UNION ALL
    SELECT 'topic', message_id, fields['Patient Id'], fields['Patient Admin Date'],
        fields['Patient Age'], fields['Patient Waittime'], fields['Patient Admission Flag'],
        fields['Department Referral'], fields['Site'], received_at
    FROM decoded_messages
    WHERE is_arrival
), parsed AS (
    SELECT *,
        TRY_CAST(patient_age AS DOUBLE) AS age,
        TRY_CAST(patient_waittime AS DOUBLE) AS wait,
        (coalesce(patient_age, '') = '' OR coalesce(isfinite(age), false))
            AND (coalesce(patient_waittime, '') = '' OR coalesce(isfinite(wait), false))
            AS measures_valid,
        list_transform([patient_admission_flag, department_referral], lambda text: regexp_replace(
            text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        )) AS stripped
    FROM raw
)
SELECT * EXCLUDE (stripped, raw_site),
    stored_at::DATE AS stored_date,
    date_trunc('hour', stored_at) AS hour_start,
    coalesce(nullif(raw_site, ''), 'Unknown') AS site,
    nullif(patient_id, '') AS patient,
    to_json([patient_id, patient_admin_date, patient_age, patient_waittime,
        patient_admission_flag, department_referral])::VARCHAR AS six_fields,
    CASE WHEN regexp_full_match(patient_admin_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND patient_admin_date NOT LIKE '0000%'
        THEN TRY_CAST(patient_admin_date AS TIMESTAMP) END AS sent_at,
    CASE WHEN isfinite(wait) AND wait >= 0 THEN wait END AS valid_wait,
    coalesce(age, 0) AS window_age,
    coalesce(wait, 0) AS window_wait,
    lower(trim(patient_admission_flag, ' ')) AS window_flag,
    coalesce(trim(department_referral, ' '), 'Unknown') AS window_department,
    CASE WHEN measures_valid THEN coalesce(age, 0) ELSE 0 END AS running_age,
    CASE WHEN measures_valid THEN coalesce(wait, 0) ELSE 0 END AS running_wait,
    lower(stripped[1]) AS flag,
    stripped[2] AS stated_department,
    coalesce(nullif(stripped[2], ''), 'Unknown') AS department
FROM parsed
