WITH met AS (
    SELECT bid_id, a.vendor AS vendor_a, b.vendor AS vendor_b
    FROM current_offers AS a JOIN current_offers AS b USING (bid_id) WHERE a.vendor < b.vendor
    QUALIFY count(*) OVER (PARTITION BY a.vendor, b.vendor) >= 5)
SELECT vendor_a, vendor_b, vendor AS vendor_c, count(*) AS shared_bids,
       count(*) FILTER (bidders = 3) AS alone_bids
FROM met JOIN current_offers USING (bid_id) JOIN bid_prices USING (bid_id)
WHERE vendor > vendor_b
GROUP BY ALL HAVING count(*) >= 5
