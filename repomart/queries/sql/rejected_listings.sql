SELECT
    row_id,
    full_name,
    source_file,
    CASE
        WHEN row_id > lowest THEN 'duplicate'
        WHEN full_name IS NULL OR repository_name IS NULL OR domain IS NULL OR stars IS NULL THEN 'missing_critical'
        WHEN coalesce(try_cast(trunc(try_cast(stars AS DOUBLE)) AS BIGINT), 0) < 0 THEN 'negative_stars'
        WHEN coalesce(try_cast(trunc(try_cast(forks AS DOUBLE)) AS BIGINT), 0) < 0 THEN 'negative_forks'
    END AS reason,
    nullif(lowest, row_id) AS first_row_id
FROM (SELECT *, min(row_id) OVER (PARTITION BY full_name) AS lowest FROM listings)
WHERE reason IS NOT NULL
