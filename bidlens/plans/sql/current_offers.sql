SELECT * EXCLUDE (scraped_at)
FROM scraped_offers
SEMI JOIN (SELECT bid_id, max(scraped_at) AS scraped_at FROM vendor_evaluations GROUP BY bid_id)
    USING (bid_id, scraped_at)
