SELECT
    full_name, domain, primary_language, license, stars, forks, open_issues, snapshot_id,
    IF(full_name IN (SELECT full_name FROM clean_repos), 'updated', 'inserted') AS action
FROM latest_snapshots
UNION ALL
SELECT full_name, domain, primary_language, license, stars, forks, open_issues, NULL, 'unchanged'
FROM clean_repos
WHERE full_name NOT IN (SELECT full_name FROM latest_snapshots)
