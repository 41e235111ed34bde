SELECT DISTINCT eval_id, bid_id, scraped_at, {name:e.vendor_name} AS vendor_name,
       coalesce(nullif({price:e.vendor_price}, 'nan'::DOUBLE), 0) AS vendor_price,
       epoch_us(landed_at) - epoch_us(scraped_at) > 86400000000 AS is_late
FROM vendor_evaluations AS e
