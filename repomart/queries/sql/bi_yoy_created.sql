WITH years AS (SELECT created_year, count(*) AS n FROM repo_times WHERE created_year IS NOT NULL GROUP BY ALL)
SELECT this.created_year, this.n AS nb_repos, prev.n AS prev_repos, (this.n - prev.n) / prev.n * 100 AS yoy_pct
FROM years AS this
LEFT JOIN years AS prev ON prev.created_year = this.created_year - 1
