-- uses: banded
SELECT movie_id, title, vote_average, vote_count::INT AS vote_count, popularity, rating_category,
       run_date::VARCHAR AS date
FROM banded
