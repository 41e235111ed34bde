SELECT pct::INTEGER AS threshold_pct, count(prices[2]) AS comparable_bids,
       count(*) FILTER ((prices[2] - prices[1]) / prices[1] > pct / 100) AS flagged_bids,
       count(*) FILTER ((levels[2] - levels[1]) / levels[1] > pct / 100) AS flagged_ignoring_ties
FROM range(10, 101, 10) AS thresholds(pct) LEFT JOIN bid_prices ON true
GROUP BY pct
