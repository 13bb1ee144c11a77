WITH incoming AS (
    SELECT * FROM logged_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq_no DESC) = 1
)
SELECT i.order_id, i.customer_id, i.order_date, i.total_amount, i.order_status, s.order_status AS previous_status,
       CASE WHEN s.order_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM incoming i LEFT JOIN current_orders s ON s.order_id = i.order_id
UNION ALL
SELECT order_id, customer_id, order_date, total_amount, order_status, order_status, 'retained'
FROM current_orders ANTI JOIN incoming USING (order_id)
