WITH RECURSIVE held AS (SELECT DISTINCT row_id, topic FROM topic_entries),
sized AS (SELECT *, count(*) OVER (PARTITION BY topic) AS n FROM held),
links AS (
    SELECT one.topic, other.topic AS linked
    FROM sized AS one
    JOIN sized AS other ON one.row_id = other.row_id AND one.topic <> other.topic
    GROUP BY one.topic, other.topic, one.n, other.n
    HAVING count(*) >= 3 AND 4 * count(*) >= one.n + other.n - count(*)
),
reached(topic, other) AS (
    SELECT topic, topic FROM links
    UNION
    SELECT reached.topic, links.linked FROM reached JOIN links ON links.topic = reached.other
),
members AS (SELECT topic, min(other) AS family FROM reached GROUP BY topic),
families AS (
    SELECT family, count(DISTINCT topic) AS family_size, count(DISTINCT row_id) AS family_repos
    FROM members
    JOIN held USING (topic)
    GROUP BY family
)
SELECT topic, n AS nb_repos, family, family_size, family_repos
FROM members
JOIN (SELECT DISTINCT topic, n FROM sized) USING (topic)
JOIN families USING (family)
