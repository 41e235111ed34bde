-- The current listings that have a current result.
SELECT * EXCLUDE (result_id, num_bidders) FROM current_listings JOIN current_results USING (bid_id)
