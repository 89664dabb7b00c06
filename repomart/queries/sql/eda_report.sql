SELECT 1 AS figure, domain AS label, 'total_stars' AS series, total_stars::DOUBLE AS value FROM eda_stars_by_domain
UNION ALL SELECT 2, primary_language, 'nb_repos', nb_repos FROM eda_top_languages
UNION ALL SELECT 3, created_year::VARCHAR, 'nb_repos', nb_repos FROM eda_yearly_trend
UNION ALL SELECT 3, created_year::VARCHAR, 'avg_stars', avg_stars FROM eda_yearly_trend
UNION ALL SELECT 4, bin_no::VARCHAR, 'linear', nb_repos FROM eda_stars_histogram
UNION ALL SELECT 4, bin_no::VARCHAR, 'log', nb_repos FROM eda_log_stars_histogram
UNION ALL SELECT 5, domain, primary_language, stars_thousands FROM eda_language_heatmap
UNION ALL SELECT 6, owner_type, 'nb_repos', nb_repos FROM eda_owner_type_share
UNION ALL SELECT 6, owner_type, 'avg_stars', avg_stars FROM eda_owner_type_share
UNION ALL SELECT 7, star_tier, 'nb_repos', nb_repos FROM eda_tier_counts
UNION ALL SELECT 8, topic, 'frequency', frequency FROM eda_top_topics
UNION ALL SELECT 9, domain, 'pct_active', pct_active FROM eda_activity_rates
UNION ALL SELECT 9, domain, 'pct_stale', pct_stale FROM eda_activity_rates
