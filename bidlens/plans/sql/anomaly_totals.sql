SELECT measure, count(bid_id) AS row_count, count(DISTINCT bid_id) AS bid_count
FROM unnest(['all', 'winner_not_lowest', 'single_bidder', 'large_gap', 'one_or_more',
             'two_or_more']) WITH ORDINALITY AS measures(measure, place)
LEFT JOIN process_bid_records
    ON [true, anomaly_winner_not_lowest, anomaly_single_bidder, anomaly_large_gap,
        anomaly_count >= 1, anomaly_count >= 2][place]
GROUP BY measure
