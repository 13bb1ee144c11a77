SELECT CASE grouping(payment_method, payment_status) WHEN 0 THEN 'detail' WHEN 1 THEN 'method' ELSE 'total' END AS row_level,
       payment_method, payment_status, count(*) AS payment_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS amount_total,
       count(*) / nullif((SELECT count(*) FROM current_payments), 0) AS count_share
FROM current_payments
GROUP BY ROLLUP (payment_method, payment_status)
