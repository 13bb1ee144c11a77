WITH amounts(table_name, seq_no, record_id, order_id, sent) AS (
    SELECT 'shop_orders', seq_no, order_id, order_id, total_amount FROM shop_orders
    UNION SELECT 'order_details', seq_no, order_detail_id, order_id, subtotal FROM order_details
    UNION SELECT 'order_promotions', seq_no, order_promotion_id, order_id, discount_applied FROM order_promotions
    UNION SELECT 'payments', seq_no, payment_id, order_id, amount FROM payments
), rounded AS (SELECT *, round(TRY_CAST(sent::VARCHAR AS DECIMAL(38, 20)), 2) AS cents FROM amounts)
SELECT table_name, seq_no, record_id, order_id,
       CASE WHEN sent IS NULL THEN 'missing' WHEN NOT isfinite(sent) THEN 'not_finite'
            WHEN cents IS NULL OR abs(cents) >= 100000000 THEN 'overflow' WHEN cents < 0 THEN 'negative' END AS problem,
       CASE WHEN problem = 'negative' THEN cents::DECIMAL(10, 2) END AS amount
FROM rounded
WHERE problem IS NOT NULL
