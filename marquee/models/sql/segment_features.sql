-- uses: track_records
SELECT movie_id, ln(days_listed), ln(peak_popularity), ln(peak_votes), last_rating
FROM track_records
WHERE peak_popularity > 0 AND peak_votes > 0 AND last_rating > 0
