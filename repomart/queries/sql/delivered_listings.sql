SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_id, * EXCLUDE (file_id, record_no)
FROM extract_raw_repos
