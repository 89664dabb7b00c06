SELECT
    files.file_id,
    files.file_name,
    files.csv_text,
    CASE
        WHEN header.fields IS NULL THEN 'empty'
        WHEN header.fields = [
            'Domain', 'Repository Name', 'Full Name', 'Description', 'Primary Language', 'Stars Count', 'Forks Count',
            'Watchers Count', 'Open Issues Count', 'Has Wiki', 'Has Pages', 'Has Projects', 'Size (KB)', 'Created At',
            'Updated At', 'Pushed At', 'Default Branch', 'Owner Login', 'Owner Type', 'License', 'Topics'
        ] THEN 'ok'
        ELSE 'bad_header'
    END AS status
FROM delivered_files AS files
LEFT JOIN (SELECT * FROM delivered_records WHERE record_no = 0) AS header USING (file_id)
