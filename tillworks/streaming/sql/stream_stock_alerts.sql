WITH counted AS (
    SELECT *, stock_level < 20 AS is_low FROM logged_readings
    WHERE product_id IS NOT NULL AND stock_level IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY last_updated = max(last_updated) OVER (PARTITION BY product_id ORDER BY seq_no)
)
SELECT seq_no, product_id, CASE WHEN is_low THEN 'low' ELSE 'recovered' END AS alert, stock_level, last_updated
FROM counted
QUALIFY is_low <> lag(is_low, 1, false) OVER (PARTITION BY product_id ORDER BY seq_no)
