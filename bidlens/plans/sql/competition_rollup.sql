SELECT coalesce(m, 'ALL') AS ministry, coalesce(c, 'ALL') AS category,
       coalesce(q, 'ALL') AS end_quarter, count(*) AS bids,
       count(*) FILTER (bidders > 3) AS multi_bidder_bids,
       count(*) FILTER (single_bidder OR winner_not_lowest OR large_gap) AS flagged_bids,
       count(DISTINCT winner) AS winners, coalesce(sum(winner_price), 0) AS spend,
       avg(gap_pct) AS mean_gap_pct
FROM (SELECT *, coalesce(ministry, 'Unknown') AS m, coalesce(category, 'Unknown') AS c,
             coalesce(year(end_day) || '-Q' || quarter(end_day), 'Unknown') AS q
      FROM bid_facts)
GROUP BY CUBE (m, c, q) HAVING count(*) > 0
