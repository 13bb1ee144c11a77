SELECT *,
       EXISTS (SELECT 1 FROM log_records r
               WHERE r.order_id = f.order_id AND record_type NOT IN ('order_status_history', 'inventory')) AS touched
FROM refreshed_order_facts f
WHERE order_id IS NOT NULL
