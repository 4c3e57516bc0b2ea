SELECT * FROM bronze_listings
