SELECT
    (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
    domain,
    count(*) AS nb_snapshots,
    count(*) FILTER (epoch_us(received_at) - epoch_us(fetched_at) > 3600e6) AS nb_late,
    count(DISTINCT full_name) AS nb_repos,
    count(DISTINCT full_name) FILTER ((pushed_at AT TIME ZONE 'UTC')::DATE = (fetched_at AT TIME ZONE 'UTC')::DATE)
        AS nb_pushed
FROM valid_snapshots
GROUP BY ALL
