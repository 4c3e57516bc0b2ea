-- uses: banded
SELECT movie_id, min(run_date) AS valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from)
       AS valid_to,
       title, rating_category, count(*) AS days_listed
FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY run_date)
              - row_number() OVER (PARTITION BY movie_id, title, rating_category ORDER BY run_date) AS stretch
    FROM banded
)
GROUP BY movie_id, title, rating_category, stretch
