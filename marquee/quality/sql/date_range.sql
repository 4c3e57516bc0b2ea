SELECT min(run_date) AS first_date, max(run_date) AS last_date FROM bronze_listings
