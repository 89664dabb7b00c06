WITH cut AS (
    SELECT
        *,
        list_filter(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
            lambda line: line <> chr(13)
        ) AS lines
    FROM delivered_files
),
numbered AS (
    SELECT
        file_id, file_name, landed_at,
        generate_subscripts(lines, 1) - 1 AS record_no,
        regexp_replace(unnest(lines), '\r$', '') AS record
    FROM cut
)
SELECT
    *,
    list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM numbered
