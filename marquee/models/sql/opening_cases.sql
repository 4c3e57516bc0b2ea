-- uses: debuts, films
SELECT if(run_date < DATE '2024-01-01', 'train', 'score') AS use, movie_id, popularity AS actual_popularity
FROM debuts SEMI JOIN films USING (movie_id)
WHERE popularity > 0
