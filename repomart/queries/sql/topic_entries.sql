SELECT row_id, domain, unnest(topics_list) AS topic, generate_subscripts(topics_list, 1) AS place
FROM clean_repos
JOIN repo_topic_lists USING (full_name)
