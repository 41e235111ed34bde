WITH scrapes AS (
    SELECT *, to_json([winner::VARCHAR, winner_price::VARCHAR, num_bidders::VARCHAR]) AS state
    FROM cleaned_results
    QUALIFY row_number() OVER (PARTITION BY bid_id, scraped_at ORDER BY result_id DESC) = 1),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY bid_id ORDER BY scraped_at)
                  AS opens
    FROM scrapes),
numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY bid_id ORDER BY scraped_at))::INTEGER
                  AS version_no
    FROM marked)
SELECT bid_id, version_no, winner, winner_price, num_bidders, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY bid_id ORDER BY version_no) AS valid_to,
       count(*) AS scrapes
FROM numbered GROUP BY bid_id, version_no, winner, winner_price, num_bidders
