SELECT category, count(*) AS bids, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       pow(2, slope) AS doubling_factor,
       CASE WHEN count(DISTINCT y) > 1 THEN pow(corr(y, x), 2) END AS r_squared
FROM (SELECT category, ln(bidders) AS x, ln(winner_price / bid_value) AS y
      FROM bid_facts WHERE bidders >= 1)
WHERE category IS NOT NULL AND y IS NOT NULL
GROUP BY category HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
