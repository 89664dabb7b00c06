SELECT domain, sum(stars)::BIGINT AS total_stars FROM clean_repos GROUP BY domain
