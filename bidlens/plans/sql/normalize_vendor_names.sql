SELECT *, {name:raw_name} AS normalized
FROM (SELECT 'vendor' AS source, eval_id AS row_id, vendor_name AS raw_name FROM vendor_evaluations
      UNION SELECT 'winner', result_id, winner_name FROM bid_results)
