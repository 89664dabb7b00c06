SELECT *, round_even(nb_repos / sum(nb_repos) OVER () * 100 * 1e2, 0) / 1e2 AS repos_share_pct
FROM (
    SELECT
        license,
        count(*) AS nb_repos,
        sum(stars)::BIGINT AS total_stars,
        round_even(sum(stars) / count(stars) * 1e2, 0) / 1e2 AS avg_stars,
        round_even(sum(popularity_score::DECIMAL(38, 6))::DOUBLE / count(popularity_score) * 1e2, 0) / 1e2 AS avg_score
    FROM transform_processed_repos
    GROUP BY license
    ORDER BY nb_repos DESC, license
    LIMIT 20
)
