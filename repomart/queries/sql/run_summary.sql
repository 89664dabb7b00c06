SELECT
    (SELECT count(*) FROM listings) AS raw_rows,
    (SELECT count(*) FROM transform_processed_repos) AS processed_rows,
    16::BIGINT AS tables_written,
    *
FROM mart_kpis
