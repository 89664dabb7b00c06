-- round_even can take a value just beside a half for a half, so ties are tested for here.
SELECT
    full_name,
    rounded[1] / 1e4 AS fork_ratio,
    rounded[2] / 1e6 AS issues_per_star,
    rounded[3] / 1e2 AS stars_per_day,
    rounded[4] / 1e4 AS forks_per_day
FROM (
    SELECT
        full_name,
        list_transform(
            [
                forks / IF(stars = 0, 1, stars) * 1e4,
                open_issues / IF(stars = 0, 1, stars) * 1e6,
                stars / IF(age_days = 0, 1, age_days) * 1e2,
                forks / IF(age_days = 0, 1, age_days) * 1e4
            ],
            lambda x: IF(x - floor(x) = 0.5, 2 * round(x / 2), round(x))
        ) AS rounded
    FROM clean_repos
    JOIN repo_time_features USING (full_name)
)
