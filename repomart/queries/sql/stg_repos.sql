SELECT
    full_name, repository_name, domain, primary_language, stars, forks, watchers, open_issues, size_kb,
    owner_login, owner_type, license, has_wiki, has_pages, has_projects, created_at, updated_at, pushed_at,
    default_branch, topics_count, has_topics, created_year, created_month, created_quarter, age_days, age_years,
    days_since_update, days_since_push, fork_ratio, issues_per_star, stars_per_day, forks_per_day, is_active,
    is_recently_updated, is_stale, star_tier, size_tier, is_org, has_license, is_open_source_friendly,
    popularity_score
FROM transform_processed_repos
