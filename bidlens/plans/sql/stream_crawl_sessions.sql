WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
                  PARTITION BY run_id ORDER BY fetched_at) > 300000000 AS opens
    FROM result_pages),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY run_id ORDER BY fetched_at) AS stretch
    FROM marked)
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
       count(*) FILTER (contains(request_url, 'getSinglePacketResultView')) AS retries
FROM numbered GROUP BY run_id, stretch
