-- uses: listings
SELECT count(*) - count(DISTINCT (movie_id, title, vote_average, vote_count, popularity, run_date)) AS duplicates
FROM listings
