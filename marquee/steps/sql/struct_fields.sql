-- uses: explode_drop_null
SELECT load_seq, genre.id AS genre_id, genre.name AS genre_name FROM explode_drop_null
