-- Reference result of the write purchase layout query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT *, strftime(transaction_date, '%Y-%m') AS purchase_month FROM p
