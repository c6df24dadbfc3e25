-- Reference result of the seasonal uplift query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
u AS (
    SELECT transaction_id, transaction_date,
           CASE WHEN month(transaction_date) IN (11, 12) THEN CAST(round_even(price * 1.5, 2) AS DECIMAL(18,2)) ELSE price END AS price,
           CAST(CASE WHEN month(transaction_date) IN (11, 12) THEN ceil(quantity * 1.5) ELSE quantity END AS INTEGER) AS quantity
    FROM p
)
SELECT transaction_id, transaction_date, price, quantity, CAST(price * quantity AS DECIMAL(18,2)) AS total_amount FROM u
