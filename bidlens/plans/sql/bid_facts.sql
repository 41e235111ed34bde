SELECT bid_id, buyer, ministry, category, title, quantity, bid_value, start_day, end_day, winner,
       winner_price, coalesce(p.bidders, 0) AS bidders, levels[1] AS l1, levels[2] AS l2,
       (l2 - l1) / l1 * 100 AS gap_pct, coalesce(p.bidders = 1, false) AS single_bidder,
       coalesce(winner_price > l1, false) AS winner_not_lowest,
       coalesce(prices[2] > l1 AND (l2 - l1) / l1 > 0.5, false) AS large_gap
FROM current_listings
LEFT JOIN current_results USING (bid_id)
LEFT JOIN bid_prices AS p USING (bid_id)
