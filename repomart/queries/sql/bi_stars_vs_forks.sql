SELECT stars, forks, count(*) AS nb_repos FROM clean_repos GROUP BY ALL
