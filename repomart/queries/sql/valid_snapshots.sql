SELECT DISTINCT * REPLACE (
    regexp_replace(domain, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS domain,
    regexp_replace(coalesce(primary_language, 'Unknown'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS primary_language,
    regexp_replace(coalesce(license, 'No License'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS license,
    coalesce(forks, 0) AS forks,
    coalesce(open_issues, 0) AS open_issues
)
FROM repo_snapshots
WHERE full_name || repository_name || domain IS NOT NULL AND stars >= 0 AND coalesce(forks, 0) >= 0
