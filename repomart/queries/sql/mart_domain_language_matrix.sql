SELECT
    domain,
    primary_language,
    dense_rank() OVER (ORDER BY primary_language)::INT AS column_no,
    coalesce(sum(stars), 0)::BIGINT AS total_stars
FROM (SELECT DISTINCT domain FROM clean_repos)
JOIN (SELECT DISTINCT primary_language FROM clean_repos) ON true
LEFT JOIN clean_repos USING (domain, primary_language)
GROUP BY domain, primary_language
