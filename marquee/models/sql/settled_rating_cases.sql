-- uses: debuts
SELECT CASE WHEN debuts.run_date < DATE '2024-01-01' THEN 'train'
            WHEN debuts.run_date >= DATE '2024-01-15' THEN 'score' END AS use,
       debuts.movie_id, debuts.vote_average AS first_rating, later.vote_average AS settled_rating
FROM debuts JOIN history AS later ON later.movie_id = debuts.movie_id AND later.run_date = debuts.run_date + 14
WHERE first_rating > 0 AND settled_rating > 0
