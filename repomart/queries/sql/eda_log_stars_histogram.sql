WITH points AS (SELECT ln(1 + stars) AS x FROM clean_repos),
bins AS (
    SELECT
        unnest(range(50))::INT AS bin_no,
        min(x) - IF(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM points
    HAVING count(*) > 0
),
edges AS (SELECT *, lo + bin_no * (hi - lo) / 50 AS bin_from, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_to FROM bins)
SELECT bin_no, bin_from, bin_to, count(x) AS nb_repos
FROM edges
LEFT JOIN points ON x >= bin_from AND (x < bin_to OR bin_no = 49)
GROUP BY ALL
