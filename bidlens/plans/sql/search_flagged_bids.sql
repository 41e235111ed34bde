SELECT (row_number() OVER (
           ORDER BY matched_words DESC, flags DESC, winner_price DESC NULLS LAST, bid_id))::INTEGER
           AS place, *
FROM (SELECT bid_id, title, buyer, winner, winner_price,
             len(list_intersect(regexp_extract_all(title, '[\pL\pN]+'),
                                ['steel', 'pump', 'computer']))::INTEGER AS matched_words,
             single_bidder::INTEGER + winner_not_lowest::INTEGER + large_gap::INTEGER AS flags
      FROM bid_facts)
WHERE matched_words > 0 AND flags > 0
QUALIFY place <= 100
