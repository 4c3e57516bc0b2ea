-- uses: listing_file_rejects
WITH delivered AS (
    SELECT files.feed_id, run_date, bool_or(reason IS NULL) AS loadable
    FROM parsed_listing_files AS files LEFT JOIN listing_file_rejects USING (file_id)
    WHERE run_date IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT feed_id,
           unnest(generate_series(min(run_date), max(max(run_date)) OVER (), INTERVAL 1 DAY))::DATE AS run_date
    FROM delivered
    GROUP BY feed_id
), stretches AS (
    SELECT *, count(*) FILTER (loadable) OVER (PARTITION BY feed_id ORDER BY run_date) AS stretch
    FROM expected LEFT JOIN delivered USING (feed_id, run_date)
)
SELECT feed_id, min(run_date) AS first_date, max(run_date) FILTER (loadable) AS last_good_date,
       count(*) FILTER (loadable) AS good_days, count(*) FILTER (NOT loadable) AS rejected_days,
       count(*) FILTER (loadable IS NULL) AS missing_days, max(outage)::INT AS longest_outage
FROM (SELECT *, count(*) FILTER (loadable IS NOT TRUE) OVER (PARTITION BY feed_id, stretch) AS outage FROM stretches)
GROUP BY feed_id
