SELECT order_status_id, order_id, lag(order_status) OVER steps AS from_status, order_status AS to_status,
       lag(status_date) OVER steps AS from_date, status_date AS to_date,
       (status_date - lag(status_date) OVER steps)::INTEGER AS days_between
FROM current_steps
WHERE order_id IS NOT NULL AND status_date IS NOT NULL
WINDOW steps AS (PARTITION BY order_id ORDER BY status_date, seq_no)
QUALIFY from_date IS NOT NULL
