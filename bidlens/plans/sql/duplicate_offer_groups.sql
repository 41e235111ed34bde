SELECT bid_id, normalized AS vendor_name, count(*) AS row_count,
       count(DISTINCT eval_id) AS evaluations, count(DISTINCT scraped_at) AS scrapes,
       count(DISTINCT spelling) AS spellings,
       CASE WHEN evaluations > scrapes THEN 'same_page' WHEN scrapes > 1 THEN 'rescrape'
            ELSE 'redelivery' END AS cause,
       count(DISTINCT price) > 1 AS prices_differ
FROM (SELECT bid_id, eval_id, scraped_at, vendor_name AS spelling, {name:vendor_name} AS normalized,
             {amount:vendor_price} AS price
      FROM vendor_evaluations)
GROUP BY bid_id, normalized HAVING count(*) > 1
