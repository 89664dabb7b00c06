SELECT
    full_name,
    stars,
    domains.total_stars AS domain_total_stars,
    domains.stars_share_pct AS domain_share_pct,
    languages.nb_repos AS language_nb_repos,
    languages.median_stars AS language_median_stars,
    owner_types.nb_repos AS owner_type_nb_repos,
    licenses.nb_repos AS license_nb_repos,
    licenses.repos_share_pct AS license_share_pct,
    tiers.nb_repos AS tier_nb_repos,
    tiers.avg_stars AS tier_avg_stars,
    periods.label AS period_label,
    periods.nb_repos AS period_nb_repos
FROM stg_repos
LEFT JOIN mart_domain AS domains USING (domain)
LEFT JOIN mart_language AS languages USING (primary_language)
LEFT JOIN mart_owner_type AS owner_types USING (owner_type)
LEFT JOIN mart_license AS licenses USING (license)
LEFT JOIN mart_star_tier AS tiers USING (star_tier)
LEFT JOIN mart_creation_trend AS periods USING (created_year, created_quarter)
