-- uses: banded
SELECT from_category, to_category, count(movie_id) AS moves, count(DISTINCT movie_id) AS films,
       moves / nullif(sum(moves) OVER (PARTITION BY from_category), 0) AS move_share
FROM (
    SELECT *, unnest(['Mala', 'Regular', 'Buena', 'Excelente']) AS to_category
    FROM (SELECT unnest(['Mala', 'Regular', 'Buena', 'Excelente']) AS from_category)
)
LEFT JOIN (
    SELECT movie_id, rating_category AS from_category,
           lead(rating_category) OVER (PARTITION BY movie_id ORDER BY run_date) AS to_category
    FROM banded
) USING (from_category, to_category)
GROUP BY from_category, to_category
