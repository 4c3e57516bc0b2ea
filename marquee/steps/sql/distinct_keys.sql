SELECT DISTINCT movie_id FROM bronze_listings
