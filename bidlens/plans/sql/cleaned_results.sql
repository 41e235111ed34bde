-- Every distinct result row with its clean winner and price.
SELECT DISTINCT bid_id, scraped_at, result_id, {vendor:winner_name} AS winner,
       {amount:r.winner_price} AS winner_price, num_bidders
FROM bid_results AS r
