-- Reference result of the date span query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT min(transaction_date) AS earliest_transaction, max(transaction_date) AS latest_transaction,
       CAST(CAST(max(transaction_date) AS DATE) - CAST(min(transaction_date) AS DATE) AS INTEGER) AS days_span
FROM p
