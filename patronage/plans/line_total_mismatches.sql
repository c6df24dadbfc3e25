-- Reference result of the line total mismatches query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT transaction_id, price, quantity, total_amount, CAST(price * quantity AS DECIMAL(18,2)) AS expected_total,
       CAST(total_amount - price * quantity AS DECIMAL(18,2)) AS difference
FROM p WHERE price IS NOT NULL AND total_amount IS NOT NULL AND total_amount <> price * quantity
