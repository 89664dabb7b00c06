SELECT
    full_name, snapshot_id, fetched_at, domain, primary_language, license, stars, forks, open_issues, pushed_at,
    coalesce(epoch_us(fetched_at) - epoch_us(pushed_at) < 91 * 86400e6, false) AS is_active
FROM latest_snapshots
