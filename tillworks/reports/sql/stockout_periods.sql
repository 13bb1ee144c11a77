WITH empty_readings AS (
    SELECT product_id, last_updated, stock_level,
           min(last_updated) FILTER (stock_level > 0) OVER (PARTITION BY product_id ORDER BY last_updated DESC) AS ended_at
    FROM stock_timeline QUALIFY stock_level <= 0
)
SELECT product_id, min(last_updated) AS started_at, ended_at, count(*) AS reading_count
FROM empty_readings
GROUP BY product_id, ended_at
