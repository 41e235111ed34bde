WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY value DESC, name)::INTEGER AS place,
           if(section = 'vendors', 5, 10) AS room
    FROM insights_report WHERE section IN ('vendors', 'categories'))
SELECT section, place AS line_no, name AS label, value FROM ranked WHERE place <= room
UNION ALL
SELECT section, room + 1, 'more', count(*) FROM ranked WHERE place > room GROUP BY section, room
UNION ALL
SELECT section, 1,
       CASE WHEN value > 50 THEN 'healthy' WHEN value > 25 THEN 'moderate' ELSE 'low' END, value
FROM insights_report WHERE section = 'competition'
UNION ALL
SELECT section, line_no, label, value
FROM insights_report
JOIN (VALUES ('anomaly_winner_not_lowest', 1, 'Winner Not Lowest'),
             ('anomaly_single_bidder', 2, 'Single Bidder'),
             ('anomaly_large_gap', 3, 'Large Gap')) AS headings(name, line_no, label) USING (name)
WHERE section = 'anomalies'
