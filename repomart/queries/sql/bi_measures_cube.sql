SELECT
    concat_ws(
        ',',
        IF(grouping(domain) = 0, 'domain', NULL),
        IF(grouping(primary_language) = 0, 'primary_language', NULL),
        IF(grouping(star_tier) = 0, 'star_tier', NULL),
        IF(grouping(owner_type) = 0, 'owner_type', NULL)
    ) AS grouped_by,
    domain, primary_language, star_tier, owner_type,
    count(*) AS total_repos,
    sum(stars)::BIGINT AS total_stars,
    avg(stars) AS avg_stars,
    median(stars) AS median_stars,
    avg(is_active::INT) * 100 AS pct_active,
    avg(is_stale::INT) * 100 AS pct_stale,
    avg(has_license::INT) * 100 AS pct_with_license
FROM transform_processed_repos
GROUP BY CUBE (domain, primary_language, star_tier, owner_type)
HAVING count(*) > 0
