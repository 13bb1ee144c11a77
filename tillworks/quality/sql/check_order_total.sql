SELECT order_id, total_amount, coalesce(subtotals, 0)::DECIMAL(18, 2) AS line_total,
       coalesce(discounts, 0)::DECIMAL(18, 2) AS discount_total,
       (total_amount - (line_total - discount_total))::DECIMAL(18, 2) AS difference
FROM current_orders
LEFT JOIN (SELECT order_id, sum(subtotal) AS subtotals FROM current_lines GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, sum(discount_applied) AS discounts FROM current_uses GROUP BY order_id) USING (order_id)
WHERE difference IS DISTINCT FROM 0
