WITH offers AS (SELECT *, count(*) OVER (PARTITION BY vendor) AS bids FROM current_offers)
SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) AS shared_bids, a.bids AS bids_a,
       b.bids AS bids_b, count(*) / (a.bids + b.bids - count(*)) AS overlap
FROM offers AS a JOIN offers AS b ON a.bid_id = b.bid_id AND a.vendor < b.vendor
GROUP BY a.vendor, b.vendor, a.bids, b.bids HAVING count(*) >= 3
