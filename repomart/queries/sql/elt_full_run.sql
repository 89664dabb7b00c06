SELECT * FROM {run_summary listings=delivered_listings}
