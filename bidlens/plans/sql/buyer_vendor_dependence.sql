SELECT buyer, winner, count(*) AS wins,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY buyer) AS buyer_share_pct,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY winner) AS vendor_share_pct,
       coalesce(sum(winner_price), 0) AS won_value
FROM current_awards WHERE buyer IS NOT NULL AND winner IS NOT NULL
GROUP BY buyer, winner
QUALIFY wins >= 3 AND buyer_share_pct >= 20
