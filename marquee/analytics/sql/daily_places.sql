-- uses: history
SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY popularity DESC, movie_id) AS place FROM history
