-- uses: cleaned_movies
SELECT load_seq, release_date FROM cleaned_movies
