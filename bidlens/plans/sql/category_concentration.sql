WITH shares AS (
    SELECT category, count(*) AS wins, 100 * count(*) / sum(count(*)) OVER market AS of_wins,
           100 * sum(winner_price) / sum(sum(winner_price)) OVER market AS of_value,
           row_number() OVER (PARTITION BY category ORDER BY count(*) DESC) AS place
    FROM current_awards WHERE category IS NOT NULL AND winner IS NOT NULL
    GROUP BY category, winner WINDOW market AS (PARTITION BY category))
SELECT category, sum(wins)::BIGINT AS awards, count(*) AS winners,
       sum(of_wins * of_wins) AS hhi_wins, sum(of_value * of_value) AS hhi_value,
       sum(of_wins) FILTER (place <= 4) AS top_four_pct
FROM shares GROUP BY category
