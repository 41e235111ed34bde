-- Per bid with offers: its bidders, its sorted prices and its sorted distinct prices.
SELECT bid_id, count(*) AS bidders, list_sort(list(price) FILTER (price IS NOT NULL)) AS prices,
       list_sort(list_distinct(prices)) AS levels
FROM current_offers GROUP BY bid_id
