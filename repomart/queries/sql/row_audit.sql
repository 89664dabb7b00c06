SELECT
    (SELECT count(*) FROM listings) AS rows_read,
    count(*) FILTER (reason = 'duplicate') AS duplicates_removed,
    count(*) FILTER (reason = 'missing_critical') AS missing_dropped,
    count(*) FILTER (reason LIKE 'negative%') AS negative_dropped,
    (SELECT count(*) FROM clean_repos) AS rows_kept,
    count(*) AS rows_removed
FROM rejected_listings
