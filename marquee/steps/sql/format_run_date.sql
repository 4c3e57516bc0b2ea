SELECT response_id, strftime(run_date, 'now_playing_%Y%m%d.json') AS file_name, strftime(run_date, '%Y-%m-%d') AS date
FROM listing_pages
