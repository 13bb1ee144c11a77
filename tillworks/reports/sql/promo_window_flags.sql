SELECT order_promotion_id, order_id, promo_id, order_date, start_date, end_date,
       CASE WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN order_date BETWEEN start_date AND end_date END
           AS in_window,
       CASE WHEN in_window THEN 0 WHEN in_window IS NULL THEN NULL
            WHEN order_date < start_date THEN start_date - order_date ELSE order_date - end_date END::INTEGER AS days_outside
FROM current_uses LEFT JOIN current_orders USING (order_id) LEFT JOIN current_promotions USING (promo_id)
