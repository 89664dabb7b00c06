SELECT
    count(*) AS total_repos,
    coalesce(sum(stars), 0)::BIGINT AS total_stars,
    coalesce(sum(forks), 0)::BIGINT AS total_forks,
    round_even(sum(stars) / count(stars), 0) AS avg_stars,
    round_even(median(stars), 0) AS median_stars,
    max(stars) AS max_stars,
    round_even(sum(age_years::DECIMAL(38, 6))::DOUBLE / count(age_years) * 1e1, 0) / 1e1 AS avg_age_years,
    round_even(avg(is_active::INT) * 100 * 1e1, 0) / 1e1 AS pct_active_repos,
    round_even(avg(is_org::INT) * 100 * 1e1, 0) / 1e1 AS pct_org_repos,
    round_even(avg(has_license::INT) * 100 * 1e1, 0) / 1e1 AS pct_with_license,
    round_even(sum(fork_ratio::DECIMAL(38, 6))::DOUBLE / count(fork_ratio) * 1e4, 0) / 1e4 AS avg_fork_ratio,
    coalesce(sum(open_issues), 0)::BIGINT AS total_open_issues,
    count(DISTINCT primary_language) AS unique_languages,
    count(DISTINCT domain) AS unique_domains,
    round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e1, 0) / 1e1
        AS avg_popularity_score
FROM transform_processed_repos
