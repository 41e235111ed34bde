SELECT file_id, readable, accepted_records, rejected_records,
       count(eval_no) AS total_rows,
       count(*) FILTER (is_complete) AS complete_rows,
       count(*) FILTER (is_duplicate) AS duplicate_rows,
       count(DISTINCT vendor_name) AS vendor_names, count(DISTINCT winner_name) AS winner_names,
       min(vendor_price) AS min_vendor_price, max(vendor_price) AS max_vendor_price,
       min(winner_price) AS min_winner_price, max(winner_price) AS max_winner_price
FROM (SELECT file_id, count(*) FILTER (verdict = 'bad_file') = 0 AS readable,
             count(*) FILTER (verdict = 'accepted') AS accepted_records,
             count(*) FILTER (verdict IN ('bad_shape', 'unknown_field')) AS rejected_records
      FROM raw_files LEFT JOIN validate_raw_records USING (file_id) GROUP BY file_id)
LEFT JOIN clean_bid_records USING (file_id)
GROUP BY ALL
