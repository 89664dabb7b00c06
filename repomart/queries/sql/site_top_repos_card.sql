SELECT
    rank, full_name, domain, primary_language, stars, popularity_score,
    round(stars / nullif(max(stars) OVER (), 0) * 100)::INT AS share_of_max,
    IF(is_active, 'actif', 'stale') AS status,
    CASE WHEN popularity_score >= 90 THEN 'high' WHEN popularity_score >= 70 THEN 'middle' ELSE 'low' END AS score_band
FROM mart_top_repos
WHERE rank <= 15
