SELECT
    primary_language,
    count(*) AS nb_repos,
    sum(stars)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks,
    round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
    round_even(median(stars) * 1e2, 0) / 1e2 AS median_stars,
    round_even(sum(fork_ratio::DECIMAL(38, 6))::DOUBLE / count(fork_ratio) * 1e2, 0) / 1e2 AS avg_fork_ratio,
    round_even(sum(age_years::DECIMAL(38, 6))::DOUBLE / count(age_years) * 1e2, 0) / 1e2 AS avg_age_years,
    round_even(avg(is_active::INT) * 1e2, 0) / 1e2 AS pct_active,
    round_even(sum(topics_count) / count(topics_count) * 1e2, 0) / 1e2 AS avg_topics,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score
FROM transform_processed_repos
GROUP BY primary_language
