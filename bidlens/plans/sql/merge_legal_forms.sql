SELECT {core:winner} AS core, sum(won)::BIGINT AS wins, count(*) AS spellings,
       first(winner ORDER BY won DESC, winner) AS main_name, max(won) AS main_name_wins
FROM (SELECT winner, count(*) AS won FROM current_results WHERE winner IS NOT NULL GROUP BY winner)
GROUP BY core
