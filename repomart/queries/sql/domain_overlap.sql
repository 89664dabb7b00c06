SELECT domain AS credited_domain, other_domain, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
FROM clean_repos
JOIN (
    SELECT DISTINCT full_name, regexp_replace(domain, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS other_domain
    FROM listings
) USING (full_name)
WHERE other_domain <> domain
GROUP BY ALL
