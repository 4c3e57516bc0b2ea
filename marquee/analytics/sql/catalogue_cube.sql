-- uses: films
SELECT rolled_up::INT AS rolled_up, language_code, decade, genre_id, count(*) AS films,
       (sum(budget) FILTER (budget > 0))::BIGINT AS total_budget, avg(runtime) FILTER (runtime > 0) AS mean_runtime
FROM (
    SELECT grouping(language_code, decade, genre_id) AS rolled_up, *
    FROM (
        SELECT movie_id, budget, runtime, original_language AS language_code,
               (year(try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE)) // 10 * 10)::INT AS decade,
               unnest(if(len(genre_ids) = 0, [NULL], genre_ids)) AS genre_id
        FROM films
    )
    GROUP BY movie_id, budget, runtime, CUBE (language_code, decade, genre_id)
)
GROUP BY ALL
