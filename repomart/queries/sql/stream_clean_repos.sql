SELECT full_name, row_id, domain, primary_language, owner_type, license, stars, forks, open_issues, has_wiki
FROM clean_repos
