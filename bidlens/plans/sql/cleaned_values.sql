-- The flat rows with prices, names and gaps cleaned, before rows are compared with each other.
WITH typed AS (
    SELECT * REPLACE (nullif({price:winner_price}, 'nan'::DOUBLE) AS winner_price,
                      nullif({price:vendor_price}, 'nan'::DOUBLE) AS vendor_price,
                      {name:winner_name} AS winner_name,
                      {name:vendor_name} AS vendor_name)
    FROM flatten_raw_records)
SELECT coalesce(COLUMNS(*),
                cast_to_type(if(typeof(COLUMNS(*)) = 'VARCHAR', 'Unknown', '0'), COLUMNS(*))),
       list_count([UNPACK(COLUMNS(*)::VARCHAR)]) = len([UNPACK(COLUMNS(*)::VARCHAR)]) AS is_complete
FROM typed
