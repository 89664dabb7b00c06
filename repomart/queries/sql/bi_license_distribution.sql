WITH ranked AS (
    SELECT license, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, license) AS place
    FROM clean_repos
    GROUP BY license
),
slices AS (
    SELECT least(place, 21)::INT AS rank, IF(place <= 20, license, NULL) AS name, sum(n)::BIGINT AS nb_repos
    FROM ranked
    GROUP BY ALL
)
SELECT rank, name AS license, nb_repos, nb_repos / sum(nb_repos) OVER () * 100 AS share_pct FROM slices
