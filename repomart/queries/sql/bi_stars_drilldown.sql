SELECT
    (3 - bit_count(grouping(domain, primary_language, full_name)))::INT AS depth,
    domain, primary_language, full_name, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
FROM clean_repos
GROUP BY ROLLUP (domain, primary_language, full_name)
HAVING count(*) > 0
