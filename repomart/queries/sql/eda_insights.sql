SELECT
    first(full_name ORDER BY stars DESC, row_id) AS top_repo,
    max(stars) AS top_repo_stars,
    (SELECT domain FROM eda_stars_by_domain ORDER BY total_stars DESC, domain LIMIT 1) AS top_domain,
    (SELECT primary_language FROM eda_top_languages WHERE rank = 1) AS top_language,
    avg(is_active::INT) * 100 AS pct_active,
    avg(is_stale::INT) * 100 AS pct_stale,
    avg(is_org::INT) * 100 AS pct_org,
    avg(stars) AS avg_stars,
    avg(fork_ratio) AS avg_fork_ratio,
    avg(age_years) AS avg_age_years
FROM transform_processed_repos
