SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, winner))::INTEGER AS place,
       winner, count(*) AS wins, coalesce(sum(winner_price), 0) AS won_value,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_pct
FROM current_awards WHERE category IS NOT NULL AND winner IS NOT NULL
GROUP BY category, winner
QUALIFY place <= 5 AND wins >= 2
