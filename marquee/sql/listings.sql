-- The bronze history with NaN as null.
SELECT * REPLACE (
    if(isnan(vote_average), NULL, vote_average) AS vote_average, if(isnan(popularity), NULL, popularity) AS popularity
)
FROM bronze_listings
