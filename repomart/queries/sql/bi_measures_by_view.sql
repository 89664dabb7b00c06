SELECT
    view_id,
    count(*) FILTER (passes) AS total_repos,
    (sum(stars) FILTER (passes))::BIGINT AS total_stars,
    avg(stars) FILTER (passes) AS avg_stars,
    median(stars) FILTER (passes) AS median_stars,
    avg(fork_ratio) FILTER (passes) AS avg_fork_ratio,
    avg(popularity_score) FILTER (passes) AS avg_popularity_score,
    count(*) FILTER (rest_ok AND owner_ok AND stale_ok AND is_active) / nullif(total_repos, 0) * 100 AS pct_active,
    count(*) FILTER (rest_ok AND owner_ok AND active_ok AND is_stale) / nullif(total_repos, 0) * 100 AS pct_stale,
    count(*) FILTER (passes AND is_recently_updated) / nullif(total_repos, 0) * 100 AS pct_recently_updated,
    count(*) FILTER (rest_ok AND active_ok AND stale_ok AND is_org) / nullif(total_repos, 0) * 100 AS pct_org,
    count(*) FILTER (passes AND has_license) / nullif(total_repos, 0) * 100 AS pct_with_license
FROM (SELECT view_id FROM dashboard_views)
LEFT JOIN view_tests USING (view_id)
GROUP BY view_id
