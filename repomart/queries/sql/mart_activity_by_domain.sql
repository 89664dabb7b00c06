SELECT
    domain,
    count(*) FILTER (is_active) AS nb_active,
    count(*) FILTER (is_stale) AS nb_stale,
    count(*) AS nb_total,
    round_even(sum(days_since_push) / count(days_since_push) * 1e1, 0) / 1e1 AS avg_days_push,
    round_even(nb_active / nb_total * 100 * 1e1, 0) / 1e1 AS pct_active,
    round_even(nb_stale / nb_total * 100 * 1e1, 0) / 1e1 AS pct_stale
FROM transform_processed_repos
GROUP BY domain
