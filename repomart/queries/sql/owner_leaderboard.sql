SELECT
    owner_login,
    count(*) AS nb_repos,
    count(*) FILTER (is_active) AS nb_active,
    count(DISTINCT domain) AS nb_domains,
    sum(stars)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks,
    first(full_name ORDER BY stars DESC, row_id) AS top_repo,
    rank() OVER (ORDER BY sum(stars) DESC) AS stars_rank
FROM transform_processed_repos
WHERE owner_login IS NOT NULL
GROUP BY owner_login
