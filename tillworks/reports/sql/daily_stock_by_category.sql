WITH product_days AS (
    SELECT product_id,
           unnest(generate_series(min(last_updated)::DATE, (SELECT max(last_updated)::DATE FROM stock_timeline),
                                  INTERVAL 1 DAY)) AS day_start
    FROM stock_timeline GROUP BY product_id
)
SELECT category, day_start::DATE AS calendar_date, count(*) AS product_count, sum(stock_level)::BIGINT AS stock_units,
       count(*) FILTER (stock_level <= 0) AS out_of_stock
FROM product_days d
ASOF JOIN stock_timeline r ON r.product_id = d.product_id AND day_start + INTERVAL 1 DAY > last_updated
LEFT JOIN current_products p ON p.product_id = d.product_id
GROUP BY ALL
