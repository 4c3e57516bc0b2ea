-- uses: runs, films, cleaned_movies
-- The five terms and the outcome of the regression of time in cinemas.
SELECT 1 AS intercept, ln(films.budget), ln(films.runtime), len(countries) > 1, available_on_platform, ln(days_listed)
FROM films JOIN runs USING (movie_id) JOIN cleaned_movies USING (load_seq)
WHERE films.budget > 0 AND films.runtime > 0 AND NOT from_start AND NOT still_showing
