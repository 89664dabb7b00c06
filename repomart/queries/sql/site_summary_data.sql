SELECT
    'kpi' AS section,
    unnest([1, 2, 3, 4, 5]) AS position,
    unnest(['total_repos', 'total_stars', 'pct_active_repos', 'unique_languages', 'unique_domains']) AS label,
    unnest([total_repos, total_stars, pct_active_repos, unique_languages, unique_domains]) AS value
FROM mart_kpis
UNION ALL
SELECT 'languages', row_number() OVER (ORDER BY nb_repos DESC, primary_language)::INT AS no, primary_language, nb_repos
FROM mart_language
QUALIFY no <= 10
UNION ALL
SELECT 'years', row_number() OVER (ORDER BY created_year)::INT, created_year::VARCHAR, nb_repos FROM eda_yearly_trend
UNION ALL
SELECT 'topics', rank, topic, frequency FROM eda_top_topics
