SELECT (end_day - start_day)::INTEGER AS days_open, count(*) AS bids, avg(bidders) AS mean_bidders,
       100 * avg(single_bidder::INTEGER) AS single_bidder_pct,
       geomean(winner_price / bid_value) AS price_to_estimate
FROM bid_facts WHERE bidders > 0 AND days_open >= 0 GROUP BY days_open
