WITH RECURSIVE ties AS (
    SELECT unnest([vendor_a, vendor_b]) AS vendor, unnest([vendor_b, vendor_a]) AS partner
    FROM cobidding_pairs WHERE 3 * shared_bids >= bids_a + bids_b - shared_bids),
reach AS (
    SELECT vendor, vendor AS reached FROM ties
    UNION
    SELECT reach.vendor, partner FROM reach JOIN ties ON ties.vendor = reached)
SELECT vendor, ring, members, (sum(degree) OVER (PARTITION BY ring) // 2)::BIGINT AS links,
       coalesce(won, 0) AS wins, (sum(wins) OVER (PARTITION BY ring))::BIGINT AS ring_wins
FROM (SELECT vendor, min(reached) AS ring, count(*) AS members FROM reach GROUP BY vendor)
JOIN (SELECT vendor, count(*) AS degree FROM ties GROUP BY vendor) USING (vendor)
LEFT JOIN (SELECT winner AS vendor, count(*) AS won FROM current_results GROUP BY winner)
    USING (vendor)
WHERE members >= 3
