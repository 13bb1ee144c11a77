WITH compared AS (
    SELECT order_id, bool_or(o.seq_no IS NOT NULL) AS has_order, any_value(total_amount) AS total_amount,
           count(payment_id) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS payment_total
    FROM current_orders o FULL JOIN current_payments USING (order_id)
    WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
       CASE WHEN NOT has_order THEN 'no_order' WHEN payment_count = 0 THEN 'no_payment'
            WHEN total_amount IS NULL THEN 'no_total' WHEN payment_total < total_amount THEN 'underpaid'
            WHEN payment_total > total_amount THEN 'overpaid' END AS problem,
       total_amount, payment_count, payment_total, (payment_total - total_amount)::DECIMAL(18, 2) AS difference
FROM compared
WHERE problem IS NOT NULL
