-- uses: history
WITH steps AS (
    SELECT later.movie_id, later.run_date, earlier.vote_count AS votes_before,
           later.vote_count - earlier.vote_count AS gain, median(gain) OVER (PARTITION BY later.movie_id) AS usual_gain,
           if(later.vote_average > 0 AND earlier.vote_average > 0, later.vote_average - earlier.vote_average, NULL)
               AS rating_change
    FROM history AS later JOIN history AS earlier
        ON later.movie_id = earlier.movie_id AND later.run_date = earlier.run_date + 1
    WHERE later.vote_count > 0 AND earlier.vote_count > 0
)
SELECT movie_id, run_date,
       CASE WHEN gain >= 100 AND gain > 5 * usual_gain THEN 'surge'
            WHEN gain <= -10 AND -5 * gain >= votes_before THEN 'purge' END AS kind,
       gain, usual_gain, rating_change
FROM steps
WHERE kind IS NOT NULL
