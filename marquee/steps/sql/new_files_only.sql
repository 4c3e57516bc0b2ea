-- uses: parsed_detail_files
SELECT file_name, name_id FROM parsed_detail_files ANTI JOIN bronze_movies ON name_id = bronze_movies.movie_id
