SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) FILTER (a.price = b.price) AS tied_bids,
       count(*) FILTER (a.price = b.price AND a.price = prices[1]) AS tied_at_lowest,
       count(*) AS shared_bids
FROM bid_prices JOIN current_offers AS a USING (bid_id) JOIN current_offers AS b USING (bid_id)
WHERE a.vendor < b.vendor AND a.price IS NOT NULL AND b.price IS NOT NULL
GROUP BY a.vendor, b.vendor HAVING tied_bids >= 2
