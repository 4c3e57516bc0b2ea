-- uses: cleaned_movies
SELECT available_on_platform, count(*) AS row_count FROM cleaned_movies WHERE movie_id IS NOT NULL GROUP BY ALL
