SELECT
    domain,
    primary_language,
    row_number() OVER (PARTITION BY domain, primary_language ORDER BY stars DESC, row_id)::INT AS rank,
    full_name,
    stars,
    popularity_score,
    stars / nullif(sum(stars) OVER (PARTITION BY domain, primary_language), 0) * 100 AS share_pct
FROM transform_processed_repos
QUALIFY rank <= 10
