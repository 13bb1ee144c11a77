WITH windows AS (SELECT *, (end_date - start_date + 1)::INTEGER AS day_count FROM current_promotions WHERE start_date <= end_date)
SELECT promo_id, day_count,
       count(*) FILTER (order_date >= start_date) AS orders_during,
       count(*) FILTER (order_date < start_date) AS orders_before,
       coalesce(sum(total_amount) FILTER (order_date >= start_date), 0)::DECIMAL(18, 2) AS revenue_during,
       coalesce(sum(total_amount) FILTER (order_date < start_date), 0)::DECIMAL(18, 2) AS revenue_before,
       CASE WHEN revenue_before > 0 THEN revenue_during::DOUBLE / revenue_before::DOUBLE END AS lift
FROM windows LEFT JOIN current_orders ON order_date BETWEEN start_date - day_count AND end_date
GROUP BY promo_id, day_count
