SELECT bid_id, {tidy:l.category} AS category, {tidy:l.buyer} AS buyer,
       {tidy:split_part(l.buyer, chr(10), 1)} AS ministry, {tidy:l.title} AS title,
       {tidy:l.uom} AS uom, {amount:l.quantity} AS quantity, {amount:l.bid_value} AS bid_value,
       {day:start_date} AS start_day, {day:end_date} AS end_day, {day:award_date} AS award_day
FROM bid_listings AS l
QUALIFY row_number() OVER (PARTITION BY bid_id ORDER BY scraped_at DESC, listing_id DESC) = 1
