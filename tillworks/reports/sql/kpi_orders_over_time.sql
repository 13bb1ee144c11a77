SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM current_orders)
WHERE order_date IS NOT NULL
GROUP BY ALL
