-- Reference result of the monthly trends query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(*) AS transaction_count, sum(total_amount) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_transaction_value,
       count(DISTINCT customer_id) AS unique_customers
FROM p GROUP BY 1, 2
