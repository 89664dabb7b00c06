SELECT owner_type, count(*) AS nb_repos, count(*) / sum(count(*)) OVER () * 100 AS share_pct, avg(stars) AS avg_stars
FROM clean_repos
WHERE owner_type IS NOT NULL
GROUP BY owner_type
