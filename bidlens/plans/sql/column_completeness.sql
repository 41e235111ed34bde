WITH cells AS (
    SELECT 'bid_listings' AS source, scraped_at, column_name, cell
    FROM bid_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        bid_id, category, buyer, quantity, bid_value, award_date, detail_url, numeric_id, title,
        uom, start_date, end_date, bid_url, result_url))
    UNION ALL
    SELECT 'bid_results', scraped_at, column_name, cell
    FROM bid_results UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        bid_id, winner_name, winner_price, result_date))
    UNION ALL
    SELECT 'vendor_evaluations', scraped_at, column_name, cell
    FROM vendor_evaluations UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        bid_id, vendor_name, vendor_rank, vendor_price, status_flag, remarks)))
SELECT source, column_name, {month:scraped_at} AS scrape_month, count(*) AS total_rows,
       count(*) - count(cell) AS null_rows,
       count(*) FILTER ({stripped:cell} = '') AS blank_rows,
       count(*) FILTER (lower({stripped:cell}) IN ('-', 'n/a', 'na', 'nil', 'none', 'null'))
           AS placeholder_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM cells GROUP BY ALL
