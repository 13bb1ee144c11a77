SELECT *, violations / nullif(checked, 0) AS violation_share, 20 * violations <= checked AS passes
FROM (VALUES
    ('order_total', (SELECT count(*) FROM current_orders), (SELECT count(*) FROM check_order_total)),
    ('payment_amount',
        (SELECT count(order_id) FROM (SELECT order_id FROM current_orders UNION SELECT order_id FROM current_payments)),
        (SELECT count(*) FROM check_payment_amount)),
    ('line_subtotal', (SELECT count(*) FROM current_lines), (SELECT count(*) FROM check_line_subtotal)),
    ('delivery_lag', (SELECT count(*) FROM current_shipments), (SELECT count(*) FROM check_delivery_lag)),
    ('status_order', (SELECT count(*) FROM current_steps), (SELECT count(*) FROM check_status_order)),
    ('promo_window', (SELECT count(*) FROM current_promotions), (SELECT count(*) FROM check_promo_window))
) AS rules(rule_name, checked, violations)
