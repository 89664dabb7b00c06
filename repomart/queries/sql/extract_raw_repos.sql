SELECT * REPLACE ((SELECT moment FROM as_of) AS extracted_at) FROM stream_ingest_files
