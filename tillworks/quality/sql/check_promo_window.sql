WITH windows AS (
    SELECT promo_id, (end_date - start_date)::INTEGER AS window_days,
           CASE WHEN window_days IS NULL THEN 'no_date' WHEN window_days <= 0 THEN 'not_after_start'
                WHEN window_days < 5 THEN 'too_short' WHEN window_days > 30 THEN 'too_long' END AS problem
    FROM current_promotions
)
SELECT promo_id, window_days, problem, count(order_promotion_id) AS use_count,
       coalesce(sum(discount_applied), 0)::DECIMAL(18, 2) AS discount_total
FROM windows LEFT JOIN current_uses USING (promo_id)
WHERE problem IS NOT NULL
GROUP BY ALL
