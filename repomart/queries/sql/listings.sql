SELECT * FROM repo_listings
