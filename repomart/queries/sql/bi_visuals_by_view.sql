WITH selected AS (SELECT * FROM view_tests WHERE passes),
years AS (
    SELECT view_id, created_year, bool_or(passes) AS is_shown, count(*) AS n
    FROM view_tests
    WHERE labels_ok AND owner_ok AND active_ok AND stale_ok AND created_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    view_id, visual, created_year, created_quarter, label, stars, forks, depth, domain, primary_language, full_name,
    nb_repos, prev_repos, yoy_pct, cumulative_repos, total_stars
FROM (
    SELECT
        this.view_id, 'yoy' AS visual, this.created_year, this.n AS nb_repos, prev.n AS prev_repos,
        (this.n - prev.n) / prev.n * 100 AS yoy_pct
    FROM years AS this
    LEFT JOIN years AS prev ON prev.view_id = this.view_id AND prev.created_year = this.created_year - 1
    WHERE this.is_shown
    UNION ALL BY NAME
    SELECT
        view_id, 'cumulative' AS visual, created_year, created_quarter,
        created_year || ' ' || created_quarter AS label, count(*) AS nb_repos,
        sum(count(*)) OVER (PARTITION BY view_id ORDER BY created_year, created_quarter)::BIGINT AS cumulative_repos
    FROM selected
    WHERE created_year IS NOT NULL
    GROUP BY view_id, created_year, created_quarter
    UNION ALL BY NAME
    SELECT view_id, 'scatter' AS visual, stars, forks, count(*) AS nb_repos FROM selected GROUP BY view_id, stars, forks
    UNION ALL BY NAME
    SELECT
        view_id, 'drilldown' AS visual, (3 - bit_count(grouping(domain, primary_language, full_name)))::INT AS depth,
        domain, primary_language, full_name, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM selected
    GROUP BY view_id, ROLLUP (domain, primary_language, full_name)
)
