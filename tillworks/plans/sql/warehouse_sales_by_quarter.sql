SELECT CAST(year(order_date) AS INTEGER) AS year_no, CAST(quarter(order_date) AS INTEGER) AS quarter_no,
       count(*) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(revenue AS DOUBLE) / count(*) AS avg_order_value, avg(coalesce(products, 0)) AS products_per_order
FROM current_orders
LEFT JOIN (SELECT order_id, count(DISTINCT product_id) AS products FROM order_details GROUP BY 1) USING (order_id)
GROUP BY 1, 2
