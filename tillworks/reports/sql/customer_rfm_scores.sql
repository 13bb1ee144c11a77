WITH measured AS (
    SELECT customer_id, (DATE '2025-11-09' - max(order_date))::INTEGER AS recency_days, count(*) AS order_count,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS spend
    FROM current_orders WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-11-09' GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM measured
