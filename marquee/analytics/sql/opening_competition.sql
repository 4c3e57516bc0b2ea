-- uses: history, films
WITH listed AS (
    SELECT movie_id, run_date, popularity, genre_ids, run_date = min(run_date) OVER (PARTITION BY movie_id) AS is_debut
    FROM history JOIN films USING (movie_id)
)
SELECT film.movie_id, film.run_date AS first_date, count(*) - 1 AS rivals,
       count(*) FILTER (rival.is_debut) - 1 AS debut_rivals,
       max(film.popularity) / nullif(sum(rival.popularity), 0) AS popularity_share
FROM listed AS film JOIN listed AS rival
    ON film.run_date = rival.run_date AND list_has_any(film.genre_ids, rival.genre_ids)
WHERE film.is_debut
GROUP BY film.movie_id, film.run_date
