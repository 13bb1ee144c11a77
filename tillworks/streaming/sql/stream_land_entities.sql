SELECT seq_no, record_type, arrived_at, record_id,
       CASE WHEN record_type <> 'inventory' THEN order_id END AS order_id,
       CASE WHEN record_type = 'orders' THEN body ->> 'CustomerID'
            WHEN record_type IN ('order_details', 'inventory') THEN body ->> 'ProductID'
            WHEN record_type = 'order_promotions' THEN body ->> 'PromotionID' END AS other_id,
       amount, units,
       CASE WHEN record_type IN ('orders', 'shipments', 'order_status_history') THEN body ->> 'Status'
            WHEN record_type = 'payments' THEN body ->> 'PaymentStatus' END AS status_text,
       CASE record_type WHEN 'orders' THEN body ->> 'OrderDate' WHEN 'order_status_history' THEN body ->> 'StatusDate'
            WHEN 'shipments' THEN body ->> 'DeliveryDate' WHEN 'inventory' THEN body ->> 'LastUpdated' END AS time_text
FROM log_records
