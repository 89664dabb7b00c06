SELECT *, rank() OVER (PARTITION BY view_id ORDER BY total_stars DESC)::INT AS stars_rank
FROM (SELECT view_id, domain, sum(IF(passes, stars, 0))::BIGINT AS total_stars FROM view_tests GROUP BY ALL)
