-- Reference result of the monthly revenue query, over the raw input tables.
WITH rr AS (
    SELECT *, CASE WHEN regexp_full_match(TransactionDate, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                   THEN coalesce(try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S'),
                                 try_strptime(TransactionDate, '%Y-%m-%d')) END AS ts
    FROM retail_receipts
),
tx AS (
    SELECT TransactionID AS transaction_id, CustomerID AS customer_id, CAST(ts AS TIMESTAMP) AS transaction_date,
           ProductCategory AS product_category, Amount AS price, Quantity AS quantity,
           PaymentMethod AS payment_method, TotalAmount AS total_amount
    FROM rr WHERE ts IS NOT NULL
)
SELECT date_trunc('month', transaction_date) AS month, count(*) AS transaction_count,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_transaction_value
FROM tx GROUP BY 1
