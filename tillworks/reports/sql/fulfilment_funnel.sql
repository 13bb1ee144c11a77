WITH stages AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start,
           order_id IN (SELECT order_id FROM current_payments WHERE payment_status = 'Paid') AS has_payment,
           order_id IN (SELECT order_id FROM current_shipments) AS has_parcel,
           order_id IN (SELECT order_id FROM current_steps WHERE order_status = 'Delivered') AS has_arrived
    FROM current_orders
)
SELECT month_start, count(*) AS placed, count(*) FILTER (has_payment) AS paid,
       count(*) FILTER (has_payment AND has_parcel) AS shipped,
       count(*) FILTER (has_payment AND has_parcel AND has_arrived) AS delivered, delivered / placed AS delivered_share
FROM stages
GROUP BY month_start
