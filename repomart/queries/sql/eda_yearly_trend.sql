SELECT created_year, count(*) AS nb_repos, avg(stars) AS avg_stars
FROM transform_processed_repos
WHERE created_year >= 2010
GROUP BY created_year
