SELECT topic, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, min([row_id, place]))::INT AS rank
FROM topic_entries
GROUP BY topic
QUALIFY rank <= 100
