WITH active AS (
    SELECT vendor, date_trunc('quarter', end_day)::DATE AS period,
           min(period) OVER (PARTITION BY vendor) AS cohort
    FROM current_offers JOIN current_listings USING (bid_id) WHERE end_day IS NOT NULL)
SELECT cohort, date_diff('quarter', cohort, period)::INTEGER AS quarters_since,
       count(DISTINCT vendor) AS active_vendors, count(*) AS offers,
       100 * count(DISTINCT vendor) / any_value(entered) AS retained_pct
FROM active
JOIN (SELECT cohort, count(DISTINCT vendor) AS entered FROM active GROUP BY cohort) USING (cohort)
GROUP BY cohort, period
