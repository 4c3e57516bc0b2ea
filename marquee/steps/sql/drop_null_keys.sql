-- uses: listings
SELECT * FROM listings WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
