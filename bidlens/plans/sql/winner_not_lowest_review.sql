SELECT bid_id, winner, winner_price, min(price) AS lowest_price,
       winner_price - min(price) AS excess,
       count(*) FILTER (price < winner_price) AS cheaper_offers,
       count(*) FILTER (price < winner_price AND NOT disqualified
                        AND vendor <> coalesce(winner, '')) AS cheaper_rivals,
       CASE WHEN cheaper_rivals > 0 THEN 'unexplained'
            WHEN bool_or(price < winner_price AND vendor = winner) THEN 'own_offer'
            ELSE 'disqualified' END AS explanation
FROM current_results JOIN current_offers USING (bid_id)
GROUP BY bid_id, winner, winner_price HAVING winner_price > min(price)
