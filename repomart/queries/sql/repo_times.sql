WITH parsed AS (
    SELECT
        full_name,
        list_transform([created_at, updated_at, pushed_at], lambda text: try_cast(CASE
            WHEN NOT regexp_full_match(
                text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
            ) THEN NULL
            WHEN length(text) = 10 THEN text || ' 00:00:00Z'
            WHEN regexp_matches(text, '(Z|[+-]\d\d:\d\d)$') THEN text
            ELSE text || 'Z'
        END AS TIMESTAMPTZ)) AS times
    FROM clean_repos
)
SELECT
    full_name,
    times[1] AS created_at,
    times[2] AS updated_at,
    times[3] AS pushed_at,
    year(created_at AT TIME ZONE 'UTC')::INT AS created_year,
    month(created_at AT TIME ZONE 'UTC')::INT AS created_month,
    'Q' || quarter(created_at AT TIME ZONE 'UTC') AS created_quarter,
    floor((epoch_us((SELECT moment FROM as_of)) - epoch_us(times[1])) / 86400e6)::BIGINT AS age_days,
    floor((epoch_us((SELECT moment FROM as_of)) - epoch_us(times[2])) / 86400e6)::BIGINT AS days_since_update,
    floor((epoch_us((SELECT moment FROM as_of)) - epoch_us(times[3])) / 86400e6)::BIGINT AS days_since_push
FROM parsed
