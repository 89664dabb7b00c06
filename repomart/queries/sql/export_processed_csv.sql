SELECT
    row_id::VARCHAR AS row_id,
    nullif(full_name, '') AS full_name,
    nullif(description, '') AS description,
    nullif(license, '') AS license,
    nullif(array_to_string(topics_list, ','), '') AS topics_list,
    strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00') AS created_at,
    strftime(pushed_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S+00:00') AS pushed_at,
    stars::VARCHAR AS stars,
    IF(has_wiki, 'True', 'False') AS has_wiki,
    IF(is_active, 'True', 'False') AS is_active
FROM transform_processed_repos
