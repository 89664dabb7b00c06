SELECT
    domain,
    round_even(sum(fork_ratio::DECIMAL(38, 6))::DOUBLE / count(fork_ratio) * 1e4, 0) / 1e4 AS avg_fork_ratio,
    round_even(sum(issues_per_star::DECIMAL(38, 6))::DOUBLE / count(issues_per_star) * 1e4, 0) / 1e4
        AS avg_issues_per_star,
    round_even(sum(stars_per_day::DECIMAL(38, 6))::DOUBLE / count(stars_per_day) * 1e4, 0) / 1e4 AS avg_stars_per_day,
    round_even(sum(topics_count) / count(topics_count) * 1e4, 0) / 1e4 AS avg_topics_count,
    round_even(avg(has_wiki::INT) * 1e4, 0) / 1e4 AS pct_has_wiki,
    round_even(avg(has_pages::INT) * 1e4, 0) / 1e4 AS pct_has_pages,
    round_even(avg(has_projects::INT) * 1e4, 0) / 1e4 AS pct_has_projects
FROM transform_processed_repos
GROUP BY domain
