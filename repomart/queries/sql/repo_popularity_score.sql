SELECT * EXCLUDE (x), IF(x - floor(x) = 0.5, 2 * round(x / 2), round(x)) / 10 AS popularity_score
FROM (
    SELECT
        full_name,
        stars,
        forks,
        topics_count,
        (
            0.60e0 * (least(stars, star_cap) / nullif(star_cap, 0))
            + 0.25e0 * (least(forks, fork_cap) / nullif(fork_cap, 0))
            + 0.15e0 * (topics_count / topic_cap)
        ) * 100 * 10 AS x
    FROM clean_repos
    JOIN repo_topic_lists USING (full_name)
    JOIN score_caps ON true
)
