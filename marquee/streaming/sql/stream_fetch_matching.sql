-- uses: listing_records
SELECT DISTINCT movie_id, listed.run_date AS listed_date, response_id, (answer.run_date - listed.run_date)::INT
       AS wait_days
FROM listing_records AS listed JOIN detail_responses AS answer USING (movie_id)
WHERE http_status = 200 AND wait_days BETWEEN 0 AND 2
