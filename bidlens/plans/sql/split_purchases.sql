WITH marked AS (
    SELECT *, coalesce(start_day - lag(start_day) OVER (
                  PARTITION BY buyer, title ORDER BY start_day, bid_id) > 7, true) AS opens
    FROM current_listings WHERE buyer IS NOT NULL AND title IS NOT NULL AND start_day IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY buyer, title ORDER BY start_day, bid_id)
                  AS burst
    FROM marked)
SELECT first(bid_id ORDER BY start_day, bid_id) AS first_bid_id, buyer, title, count(*) AS bids,
       min(start_day) AS first_day, max(start_day) AS last_day, sum(bid_value) AS total_value,
       max(bid_value) AS max_value
FROM numbered GROUP BY buyer, title, burst HAVING count(*) >= 3
