WITH turns AS (
    SELECT *, lag(winner) OVER (PARTITION BY buyer, lineup ORDER BY end_day, bid_id) AS previous,
           count(*) OVER (PARTITION BY buyer, lineup, winner) AS wins
    FROM bid_facts
    JOIN (SELECT bid_id, list(vendor ORDER BY vendor) AS lineup FROM current_offers GROUP BY bid_id)
        USING (bid_id)
    WHERE buyer IS NOT NULL AND end_day IS NOT NULL AND len(lineup) >= 2
      AND list_contains(lineup, winner))
SELECT first(bid_id ORDER BY end_day, bid_id) AS first_bid_id, buyer, lineup, count(*) AS bids,
       count(*) FILTER (winner <> previous) AS switches,
       min(wins) AS min_wins, max(wins) AS max_wins
FROM turns GROUP BY buyer, lineup HAVING count(*) >= 4 AND count(DISTINCT winner) = len(lineup)
