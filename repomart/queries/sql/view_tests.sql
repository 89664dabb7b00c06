SELECT
    view_id,
    top_n,
    repos.*,
    (coalesce(len(domains), 0) = 0 OR list_contains(domains, domain))
        AND (coalesce(len(languages), 0) = 0 OR list_contains(languages, primary_language))
        AND (coalesce(len(star_tiers), 0) = 0 OR list_contains(star_tiers, star_tier)) AS labels_ok,
    labels_ok
        AND (year_from IS NULL OR created_year >= year_from)
        AND (year_to IS NULL OR created_year <= year_to) AS rest_ok,
    (coalesce(len(owner_types), 0) = 0 OR list_contains(owner_types, owner_type)) AS owner_ok,
    views.is_active IS NULL OR views.is_active = repos.is_active AS active_ok,
    views.is_stale IS NULL OR views.is_stale = repos.is_stale AS stale_ok,
    rest_ok AND owner_ok AND active_ok AND stale_ok AS passes
FROM dashboard_views AS views
JOIN transform_processed_repos AS repos ON true
