WITH bids AS (
    SELECT count(DISTINCT vendor_name) AS vendors,
           list_sort(list(DISTINCT vendor_price) FILTER (vendor_price > 0)) AS prices,
           (prices[2] - prices[1]) / prices[1] * 100 AS gap
    FROM read_processed_csv WHERE bid_id IS NOT NULL GROUP BY bid_id)
SELECT 'vendors' AS section, winner_name AS name, count(DISTINCT bid_id)::DOUBLE AS value,
       list_sort(list(DISTINCT bid_id)) AS bid_ids
FROM read_processed_csv WHERE winner_name IS NOT NULL AND bid_id IS NOT NULL
GROUP BY winner_name HAVING count(DISTINCT bid_id) >= 2
UNION ALL
SELECT 'overview', unnest(['total_bids', 'total_rows']),
       unnest([count(DISTINCT bid_id), count(*)]), NULL
FROM read_processed_csv
UNION ALL
SELECT 'competition', 'multi_bidder_percentage',
       {rounded:count(*) FILTER (vendors > 3) / nullif(count(*), 0) * 100}, NULL
FROM bids
UNION ALL
SELECT 'pricing', unnest(['average', 'median', 'min', 'max']),
       unnest([{rounded:avg(gap)}, {rounded:median(gap)}, {rounded:min(gap)}, {rounded:max(gap)}]),
       NULL
FROM bids
UNION ALL
SELECT 'categories', category, count(DISTINCT coalesce(bid_id, '')), NULL
FROM read_processed_csv WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'anomalies',
       unnest(['anomaly_winner_not_lowest', 'anomaly_single_bidder', 'anomaly_large_gap']),
       unnest([count(*) FILTER (anomaly_winner_not_lowest), count(*) FILTER (anomaly_single_bidder),
               count(*) FILTER (anomaly_large_gap)]), NULL
FROM read_processed_csv
