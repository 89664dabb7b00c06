SELECT column_name, null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM transform_processed_repos)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
