SELECT
    table_name,
    CASE table_name[:3] WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'mart' END AS layer,
    n_rows,
    control_total::BIGINT AS control_total
FROM (
    SELECT 'stg_repos', count(*), sum(stars) FROM stg_repos
    UNION ALL SELECT 'int_language_stats', count(*), sum(nb_repos) FROM int_language_stats
    UNION ALL SELECT 'int_domain_language', count(*), sum(nb_repos) FROM int_domain_language
    UNION ALL SELECT 'mart_kpis', count(*), sum(total_repos) FROM mart_kpis
    UNION ALL SELECT 'mart_domain', count(*), sum(nb_repos) FROM mart_domain
    UNION ALL SELECT 'mart_language', count(*), sum(nb_repos) FROM mart_language
    UNION ALL SELECT 'mart_owner_type', count(*), sum(nb_repos) FROM mart_owner_type
    UNION ALL SELECT 'mart_license', count(*), sum(nb_repos) FROM mart_license
    UNION ALL SELECT 'mart_star_tier', count(*), sum(nb_repos) FROM mart_star_tier
    UNION ALL SELECT 'mart_creation_trend', count(*), sum(nb_repos) FROM mart_creation_trend
    UNION ALL SELECT 'mart_activity_by_domain', count(*), sum(nb_total) FROM mart_activity_by_domain
    UNION ALL SELECT 'mart_domain_language_matrix', count(DISTINCT domain), sum(total_stars)
        FROM mart_domain_language_matrix
    UNION ALL SELECT 'mart_top_repos', count(*), sum(stars) FROM mart_top_repos
    UNION ALL SELECT 'mart_engagement', count(*), NULL FROM mart_engagement
    UNION ALL SELECT 'mart_topics_frequency', count(*), sum(frequency) FROM mart_topics_frequency
    UNION ALL SELECT 'mart_default_branch', count(*), sum(nb_repos) FROM mart_default_branch
) AS tables(table_name, n_rows, control_total)
