WITH cents AS (
    SELECT order_detail_id, order_id, product_id, subtotal,
           (100 * coalesce(discount, 0))::HUGEINT AS discount_cents,
           (100 * sum(subtotal) OVER (PARTITION BY order_id ORDER BY order_detail_id))::HUGEINT AS so_far,
           (100 * sum(subtotal) OVER (PARTITION BY order_id))::HUGEINT AS total
    FROM current_lines
    LEFT JOIN (SELECT order_id, sum(discount_applied) AS discount FROM current_uses GROUP BY order_id) USING (order_id)
    WHERE order_id IS NOT NULL AND subtotal > 0
), running AS (
    SELECT *, (sign(discount_cents) * ((2 * abs(discount_cents) * so_far + total) // (2 * total)))::BIGINT AS allocated
    FROM cents
)
SELECT order_detail_id, order_id, product_id, subtotal,
       (0.01 * (allocated - lag(allocated, 1, 0) OVER (PARTITION BY order_id ORDER BY order_detail_id)))::DECIMAL(18, 2)
           AS discount_share,
       (subtotal - discount_share)::DECIMAL(18, 2) AS net_amount
FROM running
