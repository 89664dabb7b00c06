SELECT
    domain,
    count(*) AS nb_repos,
    sum(stars)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks,
    round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
    max(stars) AS max_stars,
    round_even(sum(age_years::DECIMAL(38, 6))::DOUBLE / count(age_years) * 1e2, 0) / 1e2 AS avg_age_years,
    round_even(avg(is_active::INT) * 1e2, 0) / 1e2 AS pct_active,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score,
    round_even(sum(topics_count) / count(topics_count) * 1e2, 0) / 1e2 AS avg_topics,
    round_even(avg(is_org::INT) * 1e2, 0) / 1e2 AS pct_org,
    round_even(sum(stars) / nullif(sum(sum(stars)) OVER (), 0) * 100 * 1e2, 0) / 1e2 AS stars_share_pct
FROM transform_processed_repos
GROUP BY domain
