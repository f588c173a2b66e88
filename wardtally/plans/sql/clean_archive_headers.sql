WITH listed AS (
    SELECT archive_id, [
        {field_name: 'Patient Id', field_text: patient_id},
        {field_name: 'Patient Admin Date', field_text: patient_admin_date},
        {field_name: 'Patient Age', field_text: patient_age},
        {field_name: 'Patient Waittime', field_text: patient_waittime},
        {field_name: 'Patient Admission Flag', field_text: patient_admission_flag},
        {field_name: 'Department Referral', field_text: department_referral}
    ] || coalesce(extra, []) AS entries
    FROM arrival_archive
), entries AS (
    SELECT archive_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM listed
), stripped AS (
    SELECT archive_id, place, entry.field_name, entry.field_text AS text, regexp_replace(
        entry.field_name, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS name
    FROM entries
)
SELECT archive_id,
    last(text ORDER BY place) FILTER (name = 'Patient Id') AS patient_id,
    last(text ORDER BY place) FILTER (name = 'Patient Admin Date') AS patient_admin_date,
    last(text ORDER BY place) FILTER (name = 'Patient Age') AS patient_age,
    last(text ORDER BY place) FILTER (name = 'Patient Waittime') AS patient_waittime,
    last(text ORDER BY place) FILTER (name = 'Patient Admission Flag') AS patient_admission_flag,
    last(text ORDER BY place) FILTER (name = 'Department Referral') AS department_referral,
    (count(*) FILTER (name <> field_name))::INTEGER AS renamed,
    (count(DISTINCT name) - 6)::INTEGER AS extra_fields
FROM stripped
GROUP BY archive_id
