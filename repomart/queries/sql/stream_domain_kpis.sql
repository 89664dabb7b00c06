SELECT
    domain,
    count(*) AS nb_repos,
    count(*) FILTER (is_active) AS nb_active,
    sum(stars)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks,
    max(stars) AS max_stars,
    avg(stars) AS avg_stars,
    sum(stars) / nullif(sum(sum(stars)) OVER (), 0) * 100 AS stars_share_pct
FROM stream_latest_snapshot
GROUP BY domain
