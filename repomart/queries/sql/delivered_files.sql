SELECT * FROM listing_files
