SELECT tier_no, star_tier, count(full_name) AS nb_repos
FROM (
    VALUES
        (1, 'Rising (<5K)'), (2, 'Popular (5K-20K)'), (3, 'Trending (20K-50K)'),
        (4, 'Hot (50K-100K)'), (5, 'Legendary (100K+)')
) AS tiers(tier_no, star_tier)
LEFT JOIN repo_tiers_flags USING (star_tier)
GROUP BY ALL
