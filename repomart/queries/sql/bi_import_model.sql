WITH mart_keys(mart, key) AS (
    SELECT 'mart_domain', domain FROM mart_domain
    UNION ALL SELECT 'mart_language', primary_language FROM mart_language
    UNION ALL SELECT 'mart_owner_type', owner_type FROM mart_owner_type
    UNION ALL SELECT 'mart_license', license FROM mart_license
    UNION ALL SELECT 'mart_star_tier', star_tier FROM mart_star_tier
    UNION ALL SELECT 'mart_creation_trend', created_year || created_quarter FROM mart_creation_trend
),
detail_keys(mart, key, stars) AS (
    SELECT 'mart_domain', domain, stars FROM stg_repos
    UNION ALL SELECT 'mart_language', primary_language, stars FROM stg_repos
    UNION ALL SELECT 'mart_owner_type', owner_type, stars FROM stg_repos
    UNION ALL SELECT 'mart_license', license, stars FROM stg_repos
    UNION ALL SELECT 'mart_star_tier', star_tier, stars FROM stg_repos
    UNION ALL SELECT 'mart_creation_trend', created_year || created_quarter, stars FROM stg_repos
)
SELECT
    mart,
    count(stars) AS detail_rows,
    (SELECT count(*) FROM mart_keys WHERE mart_keys.mart = marts.mart) AS mart_rows,
    count(found) AS matched_rows,
    count(stars) - count(key) AS null_key_rows,
    count(key) - count(found) AS unmatched_rows,
    coalesce(sum(stars) FILTER (found), 0)::BIGINT AS matched_stars
FROM unnest([
    'mart_domain', 'mart_language', 'mart_owner_type', 'mart_license', 'mart_star_tier', 'mart_creation_trend'
]) AS marts(mart)
LEFT JOIN detail_keys USING (mart)
LEFT JOIN (SELECT *, true AS found FROM mart_keys) USING (mart, key)
GROUP BY marts.mart
