SELECT 1 AS run_no, * EXCLUDE (layer) FROM {load_all_tables listings=delivered_listings delivered_files=morning_files}
UNION ALL
SELECT 2, * EXCLUDE (layer) FROM {load_all_tables listings=delivered_listings}
