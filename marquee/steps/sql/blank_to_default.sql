-- uses: cleaned_movies
SELECT load_seq, homepage FROM cleaned_movies
