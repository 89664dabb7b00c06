WITH chosen AS (SELECT primary_language FROM eda_top_languages WHERE rank <= 8)
SELECT domain, primary_language, total_stars, total_stars / 1000 AS stars_thousands
FROM mart_domain_language_matrix
JOIN chosen USING (primary_language)
WHERE domain IN (SELECT domain FROM clean_repos JOIN chosen USING (primary_language))
