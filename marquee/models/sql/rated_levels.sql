-- uses: track_records, films
-- Each rated film's latest rating with its language, genres and companies.
SELECT last_rating, list_concat(
           [('language', code) FOR code IN list_distinct([original_language])],
           [('genre', id::VARCHAR) FOR id IN genre_ids],
           [('company', id::VARCHAR) FOR id IN company_ids]
       ) AS levels
FROM films JOIN track_records USING (movie_id)
WHERE last_rating > 0
