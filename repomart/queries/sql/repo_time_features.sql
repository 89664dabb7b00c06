SELECT
    * EXCLUDE (days_since_update, days_since_push),
    round_even(age_days / 365.25e0 * 1e1, 0) / 1e1 AS age_years,
    days_since_update,
    days_since_push,
    coalesce(days_since_push <= 90, false) AS is_active,
    coalesce(days_since_update <= 30, false) AS is_recently_updated,
    coalesce(days_since_push > 365, false) AS is_stale
FROM repo_times
