SELECT bid_id, coalesce(p.bidders, 0) AS bidders, prices[1] AS lowest_price, winner_price,
       coalesce(p.bidders = 1, false) AS single_bidder,
       coalesce(winner_price > prices[1], false) AS winner_not_lowest,
       coalesce((prices[2] - prices[1]) / prices[1] > 0.5, false) AS large_gap
FROM (SELECT bid_id FROM bid_results UNION SELECT bid_id FROM vendor_evaluations)
LEFT JOIN current_results USING (bid_id)
LEFT JOIN bid_prices AS p USING (bid_id)
