-- Per-customer metrics over current transaction versions with a customer.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT customer_id, count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS monetary,
       min(transaction_date) AS first_purchase_date, max(transaction_date) AS last_purchase_date
FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id
