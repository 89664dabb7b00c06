SELECT
    domain,
    topic,
    count(*) AS frequency,
    count(DISTINCT row_id) AS nb_repos,
    row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, min([row_id, place]))::INT AS rank
FROM topic_entries
GROUP BY domain, topic
QUALIFY rank <= 20
