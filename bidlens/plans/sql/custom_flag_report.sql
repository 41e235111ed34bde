SELECT unnest(['anomaly_winner_not_lowest', 'anomaly_single_bidder', 'anomaly_large_gap',
               'anomaly_no_winner', 'anomaly_above_estimate']) AS flag,
       unnest([1, 2, 3, 4, 5]) AS place,
       unnest(['Winner Not Lowest', 'Single Bidder', 'Large Gap', 'No Winner', 'Above Estimate'])
           AS label,
       unnest([count(*) FILTER (anomaly_winner_not_lowest), count(*) FILTER (anomaly_single_bidder),
               count(*) FILTER (anomaly_large_gap), count(*) FILTER (winner_name IN ('', 'none')),
               count(*) FILTER (winner_price > {amount:bid_value})]) AS row_count
FROM process_bid_records
