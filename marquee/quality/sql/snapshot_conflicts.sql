-- uses: listings
SELECT run_date, count(*) AS films, count(*) FILTER (copies > 1) AS repeated, count(*) FILTER (variants > 1)
       AS conflicting,
       count(*) FILTER (first_rating IS NULL AND ratings > 0) AS lost_ratings, coalesce(max(spread), 0) AS max_spread
FROM (
    SELECT movie_id, run_date, count(*) AS copies, count(vote_average) AS ratings,
           count(DISTINCT (title, vote_average, vote_count, popularity)) AS variants,
           first(vote_average ORDER BY batch_seq, ingest_seq) AS first_rating,
           max(vote_average) - min(vote_average) AS spread
    FROM listings
    WHERE movie_id IS NOT NULL AND run_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY run_date
