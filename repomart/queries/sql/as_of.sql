SELECT TIMESTAMPTZ '2026-03-15 00:00:00+00' AS moment
