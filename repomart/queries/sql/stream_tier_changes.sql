SELECT
    snapshot_id, full_name, fetched_at, stars,
    lag(to_tier) OVER history AS from_tier,
    to_tier,
    IF(stars > lag(stars) OVER history, 'up', 'down') AS direction
FROM (
    SELECT *, CASE
        WHEN stars > 100000 THEN 'Legendary (100K+)'
        WHEN stars > 50000 THEN 'Hot (50K-100K)'
        WHEN stars > 20000 THEN 'Trending (20K-50K)'
        WHEN stars > 5000 THEN 'Popular (5K-20K)'
        WHEN stars > 0 THEN 'Rising (<5K)'
    END AS to_tier
    FROM valid_snapshots
    WHERE stars > 0
)
WINDOW history AS (PARTITION BY full_name ORDER BY fetched_at, snapshot_id)
QUALIFY from_tier <> to_tier
