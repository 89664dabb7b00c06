SELECT
    row_number() OVER (ORDER BY stars DESC, row_id)::INT AS rank,
    full_name, repository_name, domain, primary_language, stars, forks, open_issues, license, owner_type,
    age_years, days_since_push, fork_ratio, stars_per_day, topics_count, is_active, popularity_score, star_tier
FROM transform_processed_repos
QUALIFY rank <= 200
