SELECT
    full_name, row_id, domain, stars,
    CASE
        WHEN is_early THEN 'kept'
        WHEN bool_or(is_early) OVER (PARTITION BY full_name) THEN 'replaced'
        ELSE 'inserted'
    END AS action
FROM (SELECT *, extracted_at < TIMESTAMPTZ '2026-03-14 12:00:00+00' AS is_early FROM listings)
WHERE full_name IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY full_name)
