SELECT
    full_name,
    CASE
        WHEN stars > 100000 THEN 'Legendary (100K+)'
        WHEN stars > 50000 THEN 'Hot (50K-100K)'
        WHEN stars > 20000 THEN 'Trending (20K-50K)'
        WHEN stars > 5000 THEN 'Popular (5K-20K)'
        WHEN stars > 0 THEN 'Rising (<5K)'
    END AS star_tier,
    CASE
        WHEN size_kb > 100000 THEN 'Large (100MB+)'
        WHEN size_kb > 10000 THEN 'Medium (10-100MB)'
        WHEN size_kb > 1000 THEN 'Small (1-10MB)'
        WHEN size_kb >= 0 THEN 'Tiny (<1MB)'
    END AS size_tier,
    coalesce(owner_type = 'Organization', false) AS is_org,
    license <> 'No License' AS has_license,
    has_license AND has_wiki AS is_open_source_friendly
FROM clean_repos
