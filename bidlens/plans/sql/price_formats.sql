WITH lines AS (
    SELECT DISTINCT bid_id, scraped_at, eval_id, vendor_price, ln({amount:vendor_price}) AS y
    FROM vendor_evaluations),
compared AS (
    SELECT vendor_price, y,
           CASE WHEN count(y) OVER rest >= 3 THEN abs(y - avg(y) OVER rest) END AS distance
    FROM lines
    WINDOW rest AS (PARTITION BY bid_id, scraped_at ORDER BY eval_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT regexp_replace({folded:vendor_price}, '\p{Nd}[\p{Nd},]*', '9', 'g') AS price_format,
       min(vendor_price) AS example, count(*) AS lines, count(*) - count(y) AS unpriced,
       count(distance) AS compared, count(*) FILTER (distance > ln(10)) AS off_scale
FROM compared WHERE vendor_price IS NOT NULL GROUP BY price_format
