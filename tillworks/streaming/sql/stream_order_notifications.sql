WITH reports AS (
    SELECT * FROM logged_steps ANTI JOIN order_status_history USING (order_id, order_status)
    WHERE order_id IS NOT NULL AND order_status IN ('Shipped', 'Delivered', 'Canceled')
    QUALIFY row_number() OVER (PARTITION BY order_id, order_status ORDER BY seq_no) = 1
), sources AS (
    SELECT r.seq_no, o.customer_id, if(o.seq_no < r.seq_no, 1, 3) AS choice, abs(o.seq_no - r.seq_no) AS distance
    FROM reports r JOIN logged_orders o USING (order_id)
    UNION ALL SELECT r.seq_no, o.customer_id, 2, 0 FROM reports r JOIN current_orders o USING (order_id)
), chosen AS (
    SELECT * FROM sources QUALIFY row_number() OVER (PARTITION BY seq_no ORDER BY choice, distance) = 1
), emails AS (
    SELECT customer_id, email FROM exported_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id DESC) = 1
)
SELECT order_id, order_status, seq_no, status_date, customer_id, email,
       CASE WHEN choice IS NULL THEN 'waiting' WHEN email LIKE '%@%' THEN 'ready' ELSE 'no_email' END AS notice_state
FROM reports LEFT JOIN chosen USING (seq_no) LEFT JOIN emails USING (customer_id)
