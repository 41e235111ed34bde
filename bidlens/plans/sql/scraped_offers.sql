-- One offer per vendor for every scrape of every bid.
SELECT *
FROM (SELECT bid_id, scraped_at, {vendor:vendor_name} AS vendor, eval_id,
             {amount:vendor_price} AS price,
             TRY_CAST(regexp_extract({stripped:vendor_rank}, '^[Ll](\d{1,4})$', 1) AS INTEGER)
                 AS rank_no,
             coalesce(lower({stripped:status_flag}) = 'disqualified', false) AS disqualified
      FROM vendor_evaluations)
WHERE vendor IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY bid_id, scraped_at, vendor ORDER BY price NULLS LAST, eval_id) = 1
