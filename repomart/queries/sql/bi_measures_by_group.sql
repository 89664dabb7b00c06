WITH grouped AS (
    SELECT
        *,
        unnest(['domain', 'primary_language', 'owner_type', 'license', 'star_tier', 'period']) AS grouped_by,
        unnest([domain, primary_language, owner_type, license, star_tier, created_year || ' ' || created_quarter])
            AS group_value
    FROM view_tests
)
SELECT
    view_id,
    grouped_by,
    group_value,
    count(*) FILTER (passes) AS total_repos,
    (sum(stars) FILTER (passes))::BIGINT AS total_stars,
    avg(stars) FILTER (passes) AS avg_stars,
    median(stars) FILTER (passes) AS median_stars,
    avg(fork_ratio) FILTER (passes) AS avg_fork_ratio,
    avg(popularity_score) FILTER (passes) AS avg_popularity_score,
    count(*) FILTER (rest_ok AND owner_ok AND stale_ok AND is_active) / total_repos * 100 AS pct_active,
    count(*) FILTER (rest_ok AND owner_ok AND active_ok AND is_stale) / total_repos * 100 AS pct_stale,
    count(*) FILTER (passes AND is_recently_updated) / total_repos * 100 AS pct_recently_updated,
    count(*) FILTER (rest_ok AND active_ok AND stale_ok AND is_org) / total_repos * 100 AS pct_org,
    count(*) FILTER (passes AND has_license) / total_repos * 100 AS pct_with_license
FROM grouped
GROUP BY view_id, grouped_by, group_value
HAVING total_repos > 0
