WITH offered AS (
    SELECT vendor, count(*) AS bids, count(*) FILTER (disqualified) AS disqualified_bids,
           count(*) FILTER (price = prices[1]) AS lowest_bids,
           100 * count(*) FILTER (winner = vendor) / count(*) AS win_rate_pct,
           avg(price / prices[1]) AS mean_price_ratio,
           count(*) FILTER (winner = vendor AND bidders = 1) AS sole_wins
    FROM current_offers JOIN bid_prices USING (bid_id) LEFT JOIN current_results USING (bid_id)
    GROUP BY vendor),
won AS (
    SELECT winner AS vendor, count(*) AS wins, sum(winner_price) AS won_value
    FROM current_results WHERE winner IS NOT NULL GROUP BY winner)
SELECT vendor, coalesce(bids, 0) AS bids, coalesce(disqualified_bids, 0) AS disqualified_bids,
       coalesce(lowest_bids, 0) AS lowest_bids, coalesce(wins, 0) AS wins,
       coalesce(sole_wins, 0) AS sole_wins, coalesce(won_value, 0) AS won_value, win_rate_pct,
       mean_price_ratio
FROM offered FULL JOIN won USING (vendor)
