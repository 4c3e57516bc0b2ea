-- uses: films
WITH RECURSIVE links AS (
    SELECT movie_id, [imdb_id] AS link FROM films WHERE imdb_id NOT IN ('', 'unknown')
    UNION ALL
    SELECT movie_id, [release_date,
               translate(trim(title, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')]
    FROM films
    WHERE trim(title, ' ') <> '' AND try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) IS NOT NULL
), reached (movie_id, other_id) AS (
    SELECT movie_id, movie_id FROM films
    UNION
    SELECT reached.movie_id, far.movie_id
    FROM reached JOIN links AS near ON near.movie_id = other_id JOIN links AS far ON far.link = near.link
)
SELECT movie_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY movie_id
