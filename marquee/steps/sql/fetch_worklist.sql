-- uses: listing_records
SELECT movie_id, min(run_date) AS first_listed
FROM listing_records ANTI JOIN bronze_movies USING (movie_id)
WHERE movie_id IS NOT NULL AND 'movie_' || movie_id || '.json' NOT IN (SELECT file_name FROM detail_files)
GROUP BY movie_id
