-- DuckDB measures edits in bytes, so each pair is first respelt with one byte per character.
WITH spellings AS (
    SELECT stated_department AS spelling, count(*) AS arrivals, max(stored_at) AS last_seen
    FROM archived
    WHERE stated_department <> ''
        AND stated_department NOT IN (SELECT department FROM target_departments)
    GROUP BY ALL
), pairs AS (
    SELECT *, string_split(lower(spelling), '') AS found,
        string_split(lower(department), '') AS wanted
    FROM spellings JOIN target_departments ON abs(length(spelling) - length(department)) <= 2
)
SELECT spelling, department AS target_department,
    levenshtein(
        array_to_string([chr(1 + coalesce(list_position(wanted, c), 0)) FOR c IN found], ''),
        array_to_string([chr(1 + list_position(wanted, c)) FOR c IN wanted], '')
    )::INTEGER AS distance,
    arrivals, last_seen
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, list_position) = 1
