WITH left_0 AS (
    SELECT
        domain, row_id, stars,
        unnest(range(5)) AS field_no,
        unnest(['primary_language', 'license', 'owner_type', 'size_tier', 'created_year']) AS field,
        unnest([primary_language, license, owner_type, size_tier, created_year::VARCHAR]) AS value
    FROM transform_processed_repos
),
step_1 AS (
    SELECT domain, 1 AS step, field, value, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM left_0
    WHERE value IS NOT NULL
    GROUP BY domain, field_no, field, value
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY total_stars DESC, field_no, value) = 1
),
left_1 AS (
    SELECT * FROM left_0 ANTI JOIN step_1 USING (domain, field)
    WHERE row_id IN (SELECT row_id FROM left_0 JOIN step_1 USING (domain, field, value))
),
step_2 AS (
    SELECT domain, 2 AS step, field, value, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM left_1
    WHERE value IS NOT NULL
    GROUP BY domain, field_no, field, value
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY total_stars DESC, field_no, value) = 1
),
left_2 AS (
    SELECT * FROM left_1 ANTI JOIN step_2 USING (domain, field)
    WHERE row_id IN (SELECT row_id FROM left_1 JOIN step_2 USING (domain, field, value))
),
step_3 AS (
    SELECT domain, 3 AS step, field, value, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM left_2
    WHERE value IS NOT NULL
    GROUP BY domain, field_no, field, value
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY total_stars DESC, field_no, value) = 1
),
left_3 AS (
    SELECT * FROM left_2 ANTI JOIN step_3 USING (domain, field)
    WHERE row_id IN (SELECT row_id FROM left_2 JOIN step_3 USING (domain, field, value))
),
step_4 AS (
    SELECT domain, 4 AS step, field, value, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM left_3
    WHERE value IS NOT NULL
    GROUP BY domain, field_no, field, value
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY total_stars DESC, field_no, value) = 1
),
left_4 AS (
    SELECT * FROM left_3 ANTI JOIN step_4 USING (domain, field)
    WHERE row_id IN (SELECT row_id FROM left_3 JOIN step_4 USING (domain, field, value))
),
step_5 AS (
    SELECT domain, 5 AS step, field, value, count(*) AS nb_repos, sum(stars)::BIGINT AS total_stars
    FROM left_4
    WHERE value IS NOT NULL
    GROUP BY domain, field_no, field, value
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY total_stars DESC, field_no, value) = 1
)
SELECT * FROM step_1
UNION ALL SELECT * FROM step_2
UNION ALL SELECT * FROM step_3
UNION ALL SELECT * FROM step_4
UNION ALL SELECT * FROM step_5
