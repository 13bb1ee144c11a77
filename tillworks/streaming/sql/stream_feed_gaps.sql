WITH marked AS (
    SELECT record_type, arrived_at,
           arrived_at > lag(arrived_at) OVER (PARTITION BY record_type ORDER BY arrived_at) + INTERVAL 30 MINUTE AS splits
    FROM log_records
), numbered AS (
    SELECT *, count(*) FILTER (splits) OVER (PARTITION BY record_type ORDER BY arrived_at) AS stretch FROM marked
)
SELECT record_type, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS record_count,
       lag(max(arrived_at)) OVER (PARTITION BY record_type ORDER BY stretch) AS silent_since
FROM numbered
GROUP BY record_type, stretch
