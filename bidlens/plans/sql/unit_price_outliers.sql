SELECT bid_id, category, uom, unit_price, median(unit_price) OVER alike AS median_unit_price,
       unit_price / median_unit_price AS ratio, count(*) OVER alike AS peers
FROM (SELECT *, winner_price / quantity AS unit_price FROM current_awards)
WHERE category IS NOT NULL AND uom IS NOT NULL AND unit_price IS NOT NULL
WINDOW alike AS (PARTITION BY category, uom)
QUALIFY peers >= 10 AND (ratio > 4 OR ratio < 0.25)
