-- uses: project_lenient, new_files_only
SELECT film.*
FROM project_lenient AS film
SEMI JOIN new_files_only USING (file_name)
ANTI JOIN bronze_movies ON film.movie_id IS NOT DISTINCT FROM bronze_movies.movie_id
