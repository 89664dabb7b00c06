SELECT
    created_year, created_quarter,
    count(*) AS nb_repos,
    round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
    round_even(sum(forks) / count(forks) * 1e2, 0) / 1e2 AS avg_forks,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score,
    round_even(avg(is_org::INT) * 1e2, 0) / 1e2 AS pct_org,
    round_even(avg(has_license::INT) * 1e2, 0) / 1e2 AS pct_licensed,
    created_year || ' ' || created_quarter AS label
FROM transform_processed_repos
WHERE created_year IS NOT NULL
GROUP BY created_year, created_quarter
