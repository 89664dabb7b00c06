SELECT view_id, full_name, stars, dense_rank() OVER (PARTITION BY view_id ORDER BY stars DESC)::INT AS stars_rank
FROM view_tests
WHERE passes
QUALIFY stars_rank <= coalesce(top_n, 10)
