WITH accepted AS (
    SELECT file_id, record_no, record, json_extract(record, '$.evaluations[*]') AS evaluations
    FROM raw_records JOIN validate_raw_records USING (file_id, record_no)
    WHERE verdict = 'accepted'),
bids AS (
    SELECT file_id, record_no,
           {field:record, '$.bid.bid_id'} AS bid_id,
           {field:record, '$.bid.category'} AS category,
           {field:record, '$.bid.buyer'} AS buyer,
           {field:record, '$.bid.quantity'} AS quantity,
           {field:record, '$.bid.bid_value'} AS bid_value,
           {field:record, '$.bid.award_date'} AS award_date,
           {field:record, '$.bid.detail_url'} AS detail_url,
           {field:record, '$.bid.numeric_id'} AS numeric_id,
           {field:record, '$.bid.title'} AS title,
           {field:record, '$.bid.uom'} AS uom,
           {field:record, '$.bid.start_date'} AS start_date,
           {field:record, '$.bid.end_date'} AS end_date,
           {field:record, '$.bid.bid_url'} AS bid_url,
           {field:record, '$.bid.result_url'} AS result_url,
           {field:record, '$.result.winner_name'} AS winner_name,
           {field:record, '$.result.winner_price'} AS winner_price,
           {count_field:record, '$.result.num_bidders'} AS num_bidders,
           {count_field:record, '$.result.total_participants'} AS total_participants,
           {field:record, '$.result.result_date'} AS result_date
    FROM accepted),
lines AS (
    SELECT file_id, record_no, generate_subscripts(evaluations, 1) AS eval_no,
           unnest(evaluations) AS line
    FROM accepted)
SELECT file_id, record_no, coalesce(eval_no, 0)::INTEGER AS eval_no,
       bids.* EXCLUDE (file_id, record_no),
       {field:line, '$.vendor_name'} AS vendor_name,
       {field:line, '$.vendor_rank'} AS vendor_rank,
       {field:line, '$.vendor_price'} AS vendor_price,
       {field:line, '$.status_flag'} AS status_flag,
       {field:line, '$.remarks'} AS remarks
FROM bids LEFT JOIN lines USING (file_id, record_no)
