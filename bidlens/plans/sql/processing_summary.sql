SELECT count(*) AS total_rows, count(DISTINCT bid_id) AS unique_bids,
       count(DISTINCT vendor_name) AS unique_vendors,
       100 * avg(is_complete::INTEGER) AS completeness_pct,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(*) FILTER (anomaly_count > 0) AS anomalous_rows,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price,
       median(price) AS median_price
FROM (SELECT *, CASE WHEN vendor_price > 0 THEN vendor_price END AS price FROM process_bid_records)
