WITH nulled AS (
    SELECT
        *,
        list_transform(fields, lambda field: IF(field IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, field)) AS v
    FROM accepted_records
    WHERE len(fields) <= 21
)
SELECT
    file_id, record_no, v[1] AS domain, v[2] AS repository_name, v[3] AS full_name, v[4] AS description,
    v[5] AS primary_language, v[6] AS stars, v[7] AS forks, v[8] AS watchers, v[9] AS open_issues,
    v[10] AS has_wiki, v[11] AS has_pages, v[12] AS has_projects, v[13] AS size_kb, v[14] AS created_at,
    v[15] AS updated_at, v[16] AS pushed_at, v[17] AS default_branch, v[18] AS owner_login, v[19] AS owner_type,
    v[20] AS license, v[21] AS topics, file_name AS source_file, landed_at AS extracted_at
FROM nulled
