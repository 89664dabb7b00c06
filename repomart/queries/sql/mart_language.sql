SELECT
    primary_language,
    count(*) AS nb_repos,
    sum(stars)::BIGINT AS total_stars,
    round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
    round_even(median(stars) * 1e2, 0) / 1e2 AS median_stars,
    round_even(sum(forks) / count(forks) * 1e2, 0) / 1e2 AS avg_forks,
    round_even(sum(fork_ratio::DECIMAL(38, 6))::DOUBLE / count(fork_ratio) * 1e2, 0) / 1e2 AS avg_fork_ratio,
    round_even(avg(is_active::INT) * 1e2, 0) / 1e2 AS pct_active,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score
FROM transform_processed_repos
GROUP BY primary_language
