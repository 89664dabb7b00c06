WITH leaders AS (
    SELECT
        *,
        row_number() OVER (ORDER BY total_stars DESC, domain)::INT AS stars_rank,
        round_even(total_stars / nb_total, 0) AS avg_stars
    FROM eda_stars_by_domain
    JOIN mart_activity_by_domain USING (domain)
    QUALIFY stars_rank <= 10
)
SELECT
    domain, stars_rank, total_stars, avg_stars,
    row_number() OVER (ORDER BY avg_stars DESC, stars_rank)::INT AS avg_rank,
    pct_active,
    round(greatest(100 - pct_active - pct_stale, 0), 1) AS pct_between,
    pct_stale,
    row_number() OVER (ORDER BY pct_active DESC, stars_rank)::INT AS activity_rank
FROM leaders
