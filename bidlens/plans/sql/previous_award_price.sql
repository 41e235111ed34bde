WITH priced AS (
    SELECT bid_id, title, uom, end_day, winner_price / quantity AS unit_price
    FROM current_awards
    WHERE title IS NOT NULL AND uom IS NOT NULL AND end_day IS NOT NULL AND unit_price IS NOT NULL)
SELECT a.bid_id, a.unit_price, b.bid_id AS previous_bid_id, b.unit_price AS previous_unit_price,
       (a.end_day - b.end_day)::INTEGER AS days_between, a.unit_price / b.unit_price AS price_ratio
FROM priced AS a
LEFT JOIN priced AS b
    ON a.title = b.title AND a.uom = b.uom AND a.end_day - b.end_day BETWEEN 1 AND 365
QUALIFY row_number() OVER (
    PARTITION BY a.bid_id ORDER BY b.end_day DESC, b.unit_price, b.bid_id) = 1
