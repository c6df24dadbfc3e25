-- Reference result of the transaction totals query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_transactions,
       sum(total_amount) AS total_revenue, CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value
FROM p
