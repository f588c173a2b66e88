-- Every message, with the fields of those that are one JSON object. DuckDB's own check lets
-- trailing commas and NaN pass, so the text outside the strings is searched for them.
WITH checked AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        coalesce(json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}]|nan|inf'
        ), false) AS is_json
    FROM arrival_messages
), objects AS (
    SELECT *, CASE WHEN is_json AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM checked
), entries AS (
    SELECT message_id,
        unnest(json_keys(object)) AS name,
        unnest(json_extract_string(object, '$.*')) AS text,
        unnest(json_type(object, '$.*')) AS kind,
        generate_subscripts(json_keys(object), 1) AS place
    FROM objects
    WHERE object IS NOT NULL
), last_entries AS (
    SELECT * FROM entries QUALIFY place = max(place) OVER (PARTITION BY message_id, name)
), maps AS (
    SELECT message_id,
        map_from_entries(list((name, text))) AS fields,
        map_from_entries(list((name, kind))) AS kinds
    FROM last_entries
    GROUP BY message_id
)
SELECT objects.* EXCLUDE (object), object IS NOT NULL AS is_arrival,
    CASE WHEN object IS NOT NULL THEN coalesce(fields, MAP {}) END AS fields, kinds
FROM objects LEFT JOIN maps USING (message_id)
