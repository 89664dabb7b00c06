SELECT
    created_year, created_quarter, label, nb_repos,
    sum(nb_repos) OVER (ORDER BY created_year, created_quarter)::BIGINT AS cumulative_repos
FROM mart_creation_trend
