SELECT shipment_id, s.order_id, (delivery_date - order_date)::INTEGER AS lag_days,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN lag_days IS NULL THEN 'no_date'
            WHEN lag_days < 0 THEN 'before_order' WHEN lag_days < 2 THEN 'too_early'
            WHEN lag_days > 7 THEN 'too_late' END AS problem
FROM current_shipments s LEFT JOIN current_orders o ON o.order_id = s.order_id
WHERE problem IS NOT NULL
