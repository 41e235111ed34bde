SELECT listing_id, l.bid_id, count(DISTINCT result_id) AS results,
       first(result_id ORDER BY r.scraped_at, result_id) AS first_result_id,
       min(epoch_us(r.scraped_at) - epoch_us(l.scraped_at)) // 1000000 AS wait_seconds
FROM bid_listings AS l
LEFT JOIN bid_results AS r
    ON l.bid_id = r.bid_id
   AND epoch_us(r.scraped_at) - epoch_us(l.scraped_at) BETWEEN 0 AND 3600000000
GROUP BY listing_id, l.bid_id
