WITH bids AS (
    SELECT *, date_trunc('month', end_day)::DATE AS own_month
    FROM bid_facts WHERE category IS NOT NULL AND end_day IS NOT NULL),
calendar AS (
    SELECT category,
           unnest(generate_series(min(own_month), max(own_month), INTERVAL 1 MONTH))::DATE
               AS end_month
    FROM bids GROUP BY category)
SELECT c.category, end_month, count(*) FILTER (own_month = end_month) AS bids,
       count(*) FILTER (own_month = end_month AND single_bidder) AS single_bidder_bids,
       count(bid_id) AS trailing_bids, 100 * avg(single_bidder::INTEGER) AS trailing_single_pct,
       median(gap_pct) AS trailing_median_gap_pct
FROM calendar AS c
LEFT JOIN bids AS b
    ON b.category = c.category AND own_month BETWEEN end_month - INTERVAL 2 MONTH AND end_month
GROUP BY c.category, end_month
