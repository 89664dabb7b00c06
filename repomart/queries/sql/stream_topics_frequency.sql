SELECT topic, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, topic)::INT AS rank
FROM (
    SELECT regexp_replace(unnest(topics), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS topic
    FROM latest_snapshots
)
WHERE topic <> ''
GROUP BY topic
QUALIFY rank <= 100
