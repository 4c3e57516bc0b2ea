-- uses: cleaned_movies
SELECT load_seq, origin_countries FROM cleaned_movies
