-- uses: banded
SELECT movie_id, run_date, vote_average, rating_category FROM banded
