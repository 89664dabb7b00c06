SELECT
    later.*,
    earlier.is_active AND NOT later.is_active AS went_inactive,
    later.is_stale AND NOT earlier.is_stale AS went_stale
FROM (
    SELECT
        full_name, age_days, age_years, days_since_update, days_since_push, stars_per_day, forks_per_day,
        is_active, is_recently_updated, is_stale
    FROM {transform_processed_repos as_of=next_month}
) AS later
JOIN repo_time_features AS earlier USING (full_name)
