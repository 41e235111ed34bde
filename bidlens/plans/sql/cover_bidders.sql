SELECT vendor, winner, count(*) AS covered_bids, vendor_bids,
       median(price / winner_price) AS median_price_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY vendor) AS vendor_bids FROM current_offers)
JOIN current_results USING (bid_id)
WHERE winner IS NOT NULL AND price > winner_price
  AND vendor NOT IN (SELECT winner FROM current_results WHERE winner IS NOT NULL)
GROUP BY vendor, winner, vendor_bids HAVING count(*) >= 3 AND 2 * count(*) >= vendor_bids
