-- uses: listings
SELECT movie_id, date_trunc('week', run_date)::DATE AS week_start, count(*) AS sightings,
       avg(popularity) AS mean_popularity, min(vote_average) AS min_rating, max(vote_average) AS max_rating,
       max(vote_count) AS max_votes
FROM (SELECT DISTINCT * FROM listings WHERE movie_id IS NOT NULL AND run_date IS NOT NULL)
GROUP BY ALL
