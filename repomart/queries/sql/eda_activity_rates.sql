SELECT domain, avg(is_active::INT) * 100 AS pct_active, avg(is_stale::INT) * 100 AS pct_stale
FROM transform_processed_repos
GROUP BY domain
