SELECT winner, count(*) AS win_count, coalesce(sum(winner_price), 0) AS won_value,
       max(scraped_at) AS last_scraped_at
FROM cleaned_results SEMI JOIN current_results USING (result_id)
WHERE winner IS NOT NULL
GROUP BY winner HAVING count(*) >= 2
