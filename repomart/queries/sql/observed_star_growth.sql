SELECT spans.*, stars_gained / days_observed AS observed_per_day, stars_per_day AS lifetime_per_day
FROM (
    SELECT
        full_name,
        count(*) AS nb_snapshots,
        last(stars ORDER BY fetched_at, snapshot_id) - first(stars ORDER BY fetched_at, snapshot_id) AS stars_gained,
        (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS days_observed
    FROM valid_snapshots
    GROUP BY full_name
    HAVING days_observed > 0
) AS spans
LEFT JOIN repo_engagement_ratios USING (full_name)
