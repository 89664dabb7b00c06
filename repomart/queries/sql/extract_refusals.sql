SELECT file_id, file_name, record_no, 'too_many_fields' AS reason, record AS text
FROM accepted_records
WHERE len(fields) > 21
UNION ALL
SELECT file_id, file_name, NULL, status, csv_text FROM file_statuses WHERE status <> 'ok'
