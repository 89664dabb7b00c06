SELECT
    count(*) AS nb_repos,
    quantile_cont(stars::DOUBLE, 0.99) AS star_cap,
    quantile_cont(forks::DOUBLE, 0.99) AS fork_cap,
    greatest(max(topics_count), 1) AS topic_cap
FROM clean_repos
JOIN repo_topic_lists USING (full_name)
