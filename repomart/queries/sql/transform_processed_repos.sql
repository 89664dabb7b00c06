SELECT
    row_id, domain, repository_name, full_name, description, primary_language, stars, forks, watchers,
    open_issues, has_wiki, has_pages, has_projects, size_kb, times.created_at, times.updated_at,
    times.pushed_at, default_branch, owner_login, owner_type, license, topics, source_file, extracted_at,
    created_year, created_month, created_quarter, age_days, age_years, days_since_update, days_since_push,
    fork_ratio, issues_per_star, stars_per_day, forks_per_day, is_active, is_recently_updated, is_stale,
    star_tier, size_tier, topics_list, topics_count, has_topics, is_org, has_license, is_open_source_friendly,
    popularity_score
FROM clean_repos
JOIN repo_time_features AS times USING (full_name)
JOIN repo_engagement_ratios USING (full_name)
JOIN repo_tiers_flags USING (full_name)
JOIN repo_topic_lists USING (full_name)
JOIN (SELECT full_name, popularity_score FROM repo_popularity_score) USING (full_name)
