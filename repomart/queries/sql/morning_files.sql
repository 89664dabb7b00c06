SELECT * FROM listing_files WHERE landed_at < TIMESTAMPTZ '2026-03-14 12:00:00+00'
