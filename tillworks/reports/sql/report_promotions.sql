WITH used AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_type, order_id) = 1 AS is_first
    FROM current_uses JOIN current_orders USING (order_id) LEFT JOIN current_promotions USING (promo_id)
)
SELECT campaign_type, count(*) AS use_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(discount_applied), 0)::DECIMAL(18, 2) AS discount_total,
       coalesce(sum(total_amount) FILTER (is_first), 0)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (order_date BETWEEN start_date AND end_date) / count(*) AS in_window_share
FROM used
GROUP BY campaign_type
