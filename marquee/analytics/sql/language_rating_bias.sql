-- uses: banded, films
WITH cases AS (
    SELECT movie_id, coalesce(original_language, 'unknown') AS language_code,
           arg_max(rating_category, run_date) AS rating_category
    FROM banded LEFT JOIN films USING (movie_id)
    WHERE vote_average > 0
    GROUP BY ALL
), cells AS (
    SELECT language_code, rating_category, count(movie_id) AS observed,
           sum(observed) OVER (PARTITION BY language_code) * sum(observed) OVER (PARTITION BY rating_category)
               / sum(observed) OVER () AS expected,
           pow(observed - expected, 2) / expected AS cell_chi2
    FROM (SELECT DISTINCT language_code,
          unnest((SELECT list(DISTINCT rating_category) FROM cases)) AS rating_category FROM cases)
    LEFT JOIN cases USING (language_code, rating_category)
    GROUP BY language_code, rating_category
)
SELECT *, sum(cell_chi2) OVER () AS total_chi2 FROM cells
