SELECT shipment_id, order_id, carrier, tracking_number, shipment_status, delivery_date,
       strftime(drop_date, 'shipments/year=%Y/month=%m/day=%d') AS folder
FROM exported_shipments
