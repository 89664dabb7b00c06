SELECT
    full_name,
    list_filter(
        list_transform(
            string_split(topics, ','),
            lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ),
        lambda piece: piece <> ''
    ) AS topics_list,
    len(topics_list)::INT AS topics_count,
    topics_count > 0 AS has_topics
FROM clean_repos
