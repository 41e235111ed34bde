WITH checked AS (
    SELECT file_id, record_no,
           json_type(record) = 'OBJECT'
           AND coalesce(json_type(record, '$.bid'), 'OBJECT') = 'OBJECT'
           AND coalesce(json_type(record, '$.result'), 'NULL') IN ('OBJECT', 'NULL')
           AND coalesce(json_type(record, '$.evaluations'), 'ARRAY') = 'ARRAY'
           AND list_has_all(['OBJECT'], json_type(record, '$.evaluations[*]')) AS well_shaped,
           list_sort(list_distinct(list_concat(
               ['bid.' || k FOR k IN json_keys(record, '$.bid') IF k NOT IN (
                   'bid_id', 'category', 'buyer', 'quantity', 'bid_value', 'award_date',
                   'detail_url', 'numeric_id', 'title', 'uom', 'start_date', 'end_date',
                   'bid_url', 'result_url')],
               ['result.' || k FOR k IN json_keys(record, '$.result') IF k NOT IN (
                   'bid_id', 'winner_name', 'winner_price', 'num_bidders', 'total_participants',
                   'result_date')],
               ['evaluations.' || k FOR k IN flatten(json_keys(record, '$.evaluations[*]'))
                IF k NOT IN ('bid_id', 'vendor_name', 'vendor_rank', 'vendor_price', 'status_flag',
                             'remarks')]))) AS offenders
    FROM raw_records)
SELECT file_id, record_no,
       CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN len(offenders) > 0 THEN 'unknown_field'
            ELSE 'accepted' END AS verdict,
       CASE WHEN well_shaped THEN offenders ELSE [] END AS unknown_fields
FROM checked
UNION ALL
SELECT file_id, 0, 'bad_file', []
FROM raw_files
WHERE (CASE WHEN json_valid(content) THEN json_type(content) END) IS DISTINCT FROM 'ARRAY'
