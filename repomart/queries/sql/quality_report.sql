SELECT rule, rows_checked, rows_checked - sound AS violations, rows_checked = sound AS passed
FROM (
    SELECT
        count(*) AS rows_checked,
        count(DISTINCT full_name) AS full_name_unique,
        count(*) FILTER (repository_name || domain || stars || full_name IS NOT NULL) AS critical_not_null,
        count(*) FILTER (primary_language IS NOT NULL) AS language_filled,
        count(*) FILTER (license IS NOT NULL) AS license_filled,
        count(*) FILTER (star_tier IS NOT NULL) AS star_tier_filled,
        count(*) FILTER (list_count([has_wiki, has_pages, has_projects, is_active]) = 4) AS flags_filled,
        count(*) FILTER (stars >= 0) AS stars_non_negative,
        count(*) FILTER (forks >= 0) AS forks_non_negative,
        count(*) FILTER (open_issues >= 0) AS open_issues_non_negative,
        count(*) FILTER (fork_ratio >= 0) AS fork_ratio_non_negative,
        count(*) FILTER (stars_per_day >= 0) AS stars_per_day_non_negative,
        count(*) FILTER (age_days > 0) AS age_days_positive,
        count(*) FILTER (popularity_score BETWEEN 0 AND 100) AS score_in_range,
        count(*) FILTER (created_quarter IN ('Q1', 'Q2', 'Q3', 'Q4')) AS quarter_valid
    FROM transform_processed_repos
) UNPIVOT (sound FOR rule IN (COLUMNS(* EXCLUDE (rows_checked))))
