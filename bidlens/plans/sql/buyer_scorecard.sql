SELECT buyer, count(*) AS bids, 100 * count(*) FILTER (bidders > 3) / count(*) AS multi_bidder_pct,
       CASE WHEN multi_bidder_pct > 50 THEN 'healthy' WHEN multi_bidder_pct > 25 THEN 'moderate'
            ELSE 'low' END AS band,
       count(*) FILTER (single_bidder) AS single_bidder_bids,
       count(*) FILTER (winner_not_lowest) AS winner_not_lowest_bids,
       count(*) FILTER (large_gap) AS large_gap_bids, median(gap_pct) AS median_gap_pct,
       coalesce(sum(winner_price), 0) AS spend,
       coalesce(sum(winner_price) FILTER (single_bidder OR winner_not_lowest OR large_gap), 0)
           AS flagged_spend
FROM bid_facts WHERE buyer IS NOT NULL GROUP BY buyer
