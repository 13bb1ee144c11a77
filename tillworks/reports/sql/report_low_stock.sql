WITH sold AS (
    SELECT product_id, sum(quantity) AS units FROM current_lines JOIN current_orders USING (order_id)
    WHERE DATE '2025-11-09' - order_date BETWEEN 0 AND 27 GROUP BY product_id
)
SELECT product_id, stock_level, coalesce(units, 0)::BIGINT AS units_sold,
       CASE WHEN units > 0 THEN greatest(stock_level, 0) * 28 / units END AS days_of_cover
FROM current_stock LEFT JOIN sold USING (product_id)
WHERE stock_level < 20
