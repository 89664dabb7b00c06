SELECT *
FROM valid_snapshots
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC, snapshot_id DESC) = 1
