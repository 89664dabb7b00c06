SELECT *, avg_stars / nullif(avg_stars_rest, 0) AS lift
FROM (
    SELECT
        factor,
        value,
        count(*) AS nb_repos,
        avg(stars) AS avg_stars,
        ((SELECT sum(stars) FROM clean_repos) - sum(stars)) / nullif((SELECT count(*) FROM clean_repos) - count(*), 0)
            AS avg_stars_rest
    FROM (
        SELECT
            stars, domain, primary_language, license, owner_type, size_tier,
            COLUMNS(['has_wiki', 'has_pages', 'has_projects', 'has_topics', 'is_active', 'is_stale'])::VARCHAR
        FROM transform_processed_repos
    ) UNPIVOT (value FOR factor IN (COLUMNS(* EXCLUDE (stars))))
    GROUP BY factor, value
)
