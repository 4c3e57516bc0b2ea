-- uses: cleaned_movies
SELECT load_seq, available_on_platform FROM cleaned_movies
