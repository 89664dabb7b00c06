SELECT
    default_branch,
    count(*) AS nb_repos,
    round_even(sum(stars) / count(stars) * 1e1, 0) / 1e1 AS avg_stars
FROM transform_processed_repos
WHERE default_branch IS NOT NULL
GROUP BY default_branch
ORDER BY nb_repos DESC, default_branch
LIMIT 10
