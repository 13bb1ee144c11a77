SELECT order_id, h.order_status AS latest_status, status_date, count(*) OVER (PARTITION BY order_id) AS step_count,
       o.order_status, h.order_status = o.order_status AS agrees
FROM current_steps h LEFT JOIN current_orders o USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_date DESC NULLS LAST, h.seq_no DESC) = 1
