WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start, product_id, order_id
    FROM logged_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT order_id) DESC, product_id))::INTEGER AS rank_no,
       product_id, count(DISTINCT order_id) AS order_count
FROM windowed
GROUP BY window_start, product_id
QUALIFY rank_no <= 10
