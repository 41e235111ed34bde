WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY buyer, category ORDER BY end_day, bid_id) AS place,
           row_number() OVER (PARTITION BY buyer, category, winner ORDER BY end_day, bid_id) AS own,
           count(*) OVER (PARTITION BY buyer, category) AS awards
    FROM current_awards
    WHERE buyer IS NOT NULL AND category IS NOT NULL AND winner IS NOT NULL AND end_day IS NOT NULL)
SELECT arg_min(bid_id, place) AS first_bid_id, buyer, category, winner, count(*) AS wins,
       min(end_day) AS first_day, max(end_day) AS last_day, bool_or(place = awards) AS ongoing
FROM placed GROUP BY buyer, category, winner, place - own HAVING count(*) >= 3
