WITH compared AS (
    SELECT bid_id, l.bid_id IS NULL AS no_listing, r.bid_id IS NULL AS no_result,
           p.bid_id IS NULL AS no_offers, coalesce(num_bidders <> bidders, false) AS count_differs,
           winner, winner_price
    FROM current_listings AS l
    FULL JOIN current_results AS r USING (bid_id)
    FULL JOIN bid_prices AS p USING (bid_id))
SELECT c.* EXCLUDE (winner, winner_price),
       NOT no_offers AND winner IS NOT NULL AND vendor IS NULL AS winner_absent,
       coalesce(abs(price - winner_price) > 1, false) AS price_differs
FROM compared AS c LEFT JOIN current_offers AS o ON o.bid_id = c.bid_id AND vendor = winner
WHERE no_listing OR no_result OR no_offers OR count_differs OR winner_absent OR price_differs
