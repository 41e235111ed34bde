SELECT *, count(*) OVER (PARTITION BY bid_id, vendor_name) > 1 AS is_duplicate FROM cleaned_values
