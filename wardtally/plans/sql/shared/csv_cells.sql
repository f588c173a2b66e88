-- Every cell of every export. The header is record 0.
WITH split AS (
    SELECT file_id, make_timestamp(epoch_us(loaded_at)) AS loaded_at,
        regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+'
        ) AS records
    FROM arrival_files
), records AS (
    SELECT file_id, loaded_at, generate_subscripts(records, 1) - 1 AS record_no,
        regexp_extract_all(',' || unnest(records), ',((?:"[^"]*"|[^",])*)', 1) AS cells
    FROM split
), quoted AS (
    SELECT file_id, loaded_at, record_no, generate_subscripts(cells, 1)::INTEGER AS cell_no,
        unnest(cells) AS text
    FROM records
)
SELECT * EXCLUDE (text),
    CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END AS cell,
    regexp_replace(cell, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS stripped
FROM quoted
