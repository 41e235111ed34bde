SELECT * EXCLUDE (prices, vendors),
       coalesce(winner_price > prices[1], false) AS anomaly_winner_not_lowest,
       vendors = 1 AS anomaly_single_bidder,
       coalesce(prices[2] > prices[1] AND (prices[2] - prices[1]) / prices[1] > 0.5, false)
           AS anomaly_large_gap,
       anomaly_winner_not_lowest::INTEGER + anomaly_single_bidder::INTEGER
           + anomaly_large_gap::INTEGER AS anomaly_count
FROM (SELECT *, count(*) OVER (PARTITION BY $1, vendor_name) > 1 AS is_duplicate FROM to_flag)
JOIN (SELECT $1, count(DISTINCT vendor_name) AS vendors,
             min(vendor_price, 2) FILTER (WHERE vendor_price > 0) AS prices
      FROM to_flag GROUP BY ALL) USING ($1)
