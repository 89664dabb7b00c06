SELECT
    domain, primary_language,
    count(*) AS nb_repos,
    round_even(sum(stars) / count(stars) * 1e1, 0) / 1e1 AS avg_stars
FROM transform_processed_repos
GROUP BY domain, primary_language
