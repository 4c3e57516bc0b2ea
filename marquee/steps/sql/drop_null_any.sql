-- uses: listings
SELECT * FROM listings WHERE COLUMNS(*) IS NOT NULL
