-- uses: cleaned_movies
SELECT load_seq, genre_ids FROM cleaned_movies
