WITH steps AS (
    SELECT *, lag(scraped_at) OVER (PARTITION BY bid_id ORDER BY scraped_at) AS previous_at
    FROM (SELECT DISTINCT bid_id, scraped_at FROM vendor_evaluations)
    QUALIFY previous_at IS NOT NULL),
earlier AS (
    SELECT s.*, vendor, price, disqualified
    FROM steps AS s JOIN scraped_offers AS o ON o.bid_id = s.bid_id AND o.scraped_at = previous_at),
later AS (SELECT * FROM steps JOIN scraped_offers USING (bid_id, scraped_at))
SELECT bid_id, scraped_at, vendor, previous_at,
       CASE WHEN earlier.disqualified IS NULL THEN 'added'
            WHEN later.disqualified IS NULL THEN 'removed'
            WHEN earlier.disqualified <> later.disqualified THEN 'status'
            WHEN earlier.price IS DISTINCT FROM later.price THEN 'price' END AS change_kind,
       earlier.price AS old_price, later.price AS new_price
FROM earlier FULL JOIN later USING (bid_id, scraped_at, previous_at, vendor)
WHERE change_kind IS NOT NULL
