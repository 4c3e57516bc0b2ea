SELECT movie_id, 'movie_' || movie_id || '.json' AS file_name, first(body ORDER BY response_id) AS content
FROM detail_responses
WHERE http_status = 200
GROUP BY movie_id
