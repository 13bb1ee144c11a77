WITH placed AS (
    SELECT order_id, min(arrived_at) AS placed_at FROM logged_orders
    WHERE order_id IS NOT NULL AND order_status = 'Pending' GROUP BY order_id
)
SELECT o.order_id, placed_at, p.seq_no IS NOT NULL AS is_paid, payment_id, p.arrived_at AS paid_at, amount
FROM placed o
LEFT JOIN logged_payments p ON p.order_id = o.order_id AND payment_status = 'Paid'
    AND p.arrived_at BETWEEN placed_at - INTERVAL 5 MINUTE AND placed_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.arrived_at, p.seq_no) = 1
