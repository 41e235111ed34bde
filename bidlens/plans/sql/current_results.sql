SELECT * EXCLUDE (scraped_at)
FROM cleaned_results
QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY scraped_at DESC, result_id DESC) = 1
