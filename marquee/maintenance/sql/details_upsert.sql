-- uses: films, parsed_detail_files
WITH newest AS (
    SELECT * FROM parsed_detail_files
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY landed_at DESC, file_name DESC) = 1
)
SELECT movie_id, coalesce(newest.title, films.title) AS title, coalesce(newest.runtime, films.runtime) AS runtime,
       coalesce(newest.budget, films.budget) AS budget, coalesce(newest.homepage, films.homepage) AS homepage,
       CASE WHEN load_seq IS NULL THEN 'inserted'
            WHEN coalesce(newest.title, films.title) IS DISTINCT FROM films.title
              OR coalesce(newest.runtime, films.runtime) IS DISTINCT FROM films.runtime
              OR coalesce(newest.budget, films.budget) IS DISTINCT FROM films.budget
              OR coalesce(newest.homepage, films.homepage) IS DISTINCT FROM films.homepage THEN 'updated'
            ELSE 'unchanged' END AS action
FROM films FULL JOIN newest USING (movie_id)
