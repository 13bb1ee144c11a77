SELECT order_date, count(*) AS order_count, count(*) FILTER (order_status = 'Canceled') AS canceled_count,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue, revenue::DOUBLE / order_count AS avg_order_value
FROM (SELECT * FROM logged_orders WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq_no DESC) = 1)
GROUP BY order_date
