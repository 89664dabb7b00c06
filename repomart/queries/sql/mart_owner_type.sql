SELECT
    owner_type,
    count(*) AS nb_repos,
    sum(stars)::BIGINT AS total_stars,
    round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score,
    round_even(avg(is_active::INT) * 1e2, 0) / 1e2 AS pct_active,
    round_even(avg(has_license::INT) * 1e2, 0) / 1e2 AS pct_licensed
FROM transform_processed_repos
WHERE owner_type IS NOT NULL
GROUP BY owner_type
