SELECT view_id, full_name, domain, primary_language, star_tier, owner_type, created_year, stars, is_active, is_stale
FROM view_tests
WHERE passes
