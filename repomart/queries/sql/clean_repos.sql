SELECT * REPLACE (
    coalesce(try_cast(trunc(try_cast(stars AS DOUBLE)) AS BIGINT), 0) AS stars,
    coalesce(try_cast(trunc(try_cast(forks AS DOUBLE)) AS BIGINT), 0) AS forks,
    coalesce(try_cast(trunc(try_cast(watchers AS DOUBLE)) AS BIGINT), 0) AS watchers,
    coalesce(try_cast(trunc(try_cast(open_issues AS DOUBLE)) AS BIGINT), 0) AS open_issues,
    coalesce(try_cast(trunc(try_cast(size_kb AS DOUBLE)) AS BIGINT), 0) AS size_kb,
    coalesce(lower(has_wiki) IN ('true', '1'), false) AS has_wiki,
    coalesce(lower(has_pages) IN ('true', '1'), false) AS has_pages,
    coalesce(lower(has_projects) IN ('true', '1'), false) AS has_projects,
    regexp_replace(domain, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS domain,
    regexp_replace(owner_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS owner_type,
    regexp_replace(coalesce(primary_language, 'Unknown'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS primary_language,
    regexp_replace(coalesce(license, 'No License'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS license,
    coalesce(topics, '') AS topics
)
FROM listings
WHERE row_id NOT IN (SELECT row_id FROM rejected_listings)
