WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY value DESC, name) AS place
    FROM insights_report WHERE section IN ('vendors', 'categories'))
SELECT section, place, name, value::BIGINT AS bids, unnest(coalesce(bid_ids, [''])) AS bid_id
FROM placed
