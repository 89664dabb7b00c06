SELECT
    count(*) AS nb_repos,
    coalesce(list_sort(list(DISTINCT domain)), []) AS domains,
    count(DISTINCT primary_language) AS nb_languages,
    min(stars) AS min_stars,
    max(stars) AS max_stars,
    min(created_year) AS min_year,
    max(created_year) AS max_year
FROM transform_processed_repos
