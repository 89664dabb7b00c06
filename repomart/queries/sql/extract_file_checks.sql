SELECT
    file_id,
    file_name,
    status,
    count(fields) AS records,
    count(*) FILTER (len(fields) < 21) AS short_records,
    count(*) FILTER (len(fields) > 21) AS long_records,
    count(*) FILTER (len(fields) <= 21) AS loaded_records
FROM file_statuses
LEFT JOIN accepted_records USING (file_id, file_name)
GROUP BY ALL
