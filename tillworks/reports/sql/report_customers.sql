SELECT customer_id, count(*) AS order_count, count(*) FILTER (order_status = 'Canceled') AS canceled_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS spend, spend::DOUBLE / order_count AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM current_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
