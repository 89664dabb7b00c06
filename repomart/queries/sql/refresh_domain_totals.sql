WITH pairs AS (
    SELECT old.domain AS old_domain, old.stars AS old_stars, new.domain AS new_domain, new.stars AS new_stars
    FROM upsert_repo_snapshots AS new
    LEFT JOIN clean_repos AS old USING (full_name)
)
SELECT
    domain,
    count(*) FILTER (old_domain = domain) AS repos_before,
    coalesce(sum(old_stars) FILTER (old_domain = domain), 0)::BIGINT AS stars_before,
    count(*) FILTER (new_domain = domain) AS repos_after,
    coalesce(sum(new_stars) FILTER (new_domain = domain), 0)::BIGINT AS stars_after,
    count(*) FILTER (new_domain = domain AND old_domain <> domain) AS moved_in,
    count(*) FILTER (old_domain = domain AND new_domain <> domain) AS moved_out,
    count(*) FILTER (old_domain IS NULL) AS inserted,
    stars_after / (SELECT nullif(sum(new_stars), 0) FROM pairs) * 100 AS stars_share_pct
FROM (SELECT *, unnest(list_distinct([old_domain, new_domain])) AS domain FROM pairs)
GROUP BY domain
