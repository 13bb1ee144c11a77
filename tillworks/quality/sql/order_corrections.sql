SELECT order_id, seq_no, timezone('UTC', arrived_at) AS arrived_at,
       concat_ws(',', CASE WHEN customer_id IS DISTINCT FROM lag(customer_id) OVER sent THEN 'customer_id' END,
           CASE WHEN order_date IS DISTINCT FROM lag(order_date) OVER sent THEN 'order_date' END,
           CASE WHEN total_amount IS DISTINCT FROM lag(total_amount) OVER sent THEN 'total_amount' END,
           CASE WHEN order_status IS DISTINCT FROM lag(order_status) OVER sent THEN 'order_status' END) AS changed_fields,
       lag(order_status) OVER sent AS previous_status, order_status,
       lag(total_amount) OVER sent AS previous_amount, total_amount
FROM all_orders
WHERE order_id IS NOT NULL
WINDOW sent AS (PARTITION BY order_id ORDER BY seq_no)
QUALIFY row_number() OVER sent > 1 AND changed_fields <> ''
