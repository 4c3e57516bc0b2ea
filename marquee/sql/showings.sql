SELECT DISTINCT movie_id, run_date FROM bronze_listings WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
