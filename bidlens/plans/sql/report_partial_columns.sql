WITH offers AS (
    SELECT bid_id, {name:vendor_name} AS vendor,
           nullif({price:vendor_price}, 'nan'::DOUBLE) AS price
    FROM vendor_evaluations),
bids AS (
    SELECT {available:bid_id} AS known_id, count(*) AS lines, count(DISTINCT vendor) AS spellings,
           count(DISTINCT {available:vendor}) AS vendors,
           list_sort(list(price) FILTER (price > 0)) AS tied,
           list_sort(list_distinct(tied)) AS levels
    FROM offers GROUP BY bid_id)
SELECT 'vendor_evaluations' AS source, coalesce(sum(lines), 0)::BIGINT AS total_rows,
       count(known_id) AS total_bids,
       (SELECT count(*) FROM (SELECT 1 FROM offers
                              QUALIFY count(*) OVER (PARTITION BY bid_id, vendor) > 1))
           AS duplicate_rows,
       0::BIGINT AS winner_not_lowest_rows,
       coalesce(sum(lines) FILTER (spellings = 1), 0)::BIGINT AS single_bidder_rows,
       coalesce(sum(lines) FILTER (tied[2] > tied[1] AND (tied[2] - tied[1]) / tied[1] > 0.5), 0)
           ::BIGINT AS large_gap_rows,
       {rounded:avg((vendors > 3)::INTEGER) FILTER (known_id IS NOT NULL) * 100}
           AS multi_bidder_percentage,
       {rounded:avg((levels[2] - levels[1]) / levels[1] * 100) FILTER (known_id IS NOT NULL)}
           AS gap_average,
       0::BIGINT AS repeat_winners, 0::BIGINT AS categories
FROM bids
UNION ALL
SELECT 'bid_results', count(*), count(DISTINCT {available:bid_id}), 0, 0, 0, 0, 0, 0,
       (SELECT count({available:winner})
        FROM (SELECT {name:winner_name} AS winner FROM bid_results
              GROUP BY winner HAVING count(DISTINCT {available:bid_id}) >= 2)), 0
FROM bid_results
UNION ALL
SELECT 'bid_listings', count(*), count(DISTINCT {available:bid_id}), 0, 0, 0, 0, 0, 0, 0,
       count(DISTINCT {available:coalesce(category, 'Unknown')})
FROM bid_listings
