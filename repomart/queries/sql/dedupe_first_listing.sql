SELECT row_id, full_name, domain, stars, source_file, count(*) OVER (PARTITION BY full_name) AS times_listed
FROM listings
QUALIFY row_id = min(row_id) OVER (PARTITION BY full_name)
