SELECT *
FROM delivered_records
WHERE record_no > 0 AND file_id IN (SELECT file_id FROM file_statuses WHERE status = 'ok')
