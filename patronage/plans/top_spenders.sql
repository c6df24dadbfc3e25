-- Reference result of the top spenders query, over the raw input tables.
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
),
g AS (
    SELECT customer_id, count(*) AS transaction_count, coalesce(sum(total_amount), 0) AS total_spent,
           avg(total_amount) AS avg_transaction_value, min(transaction_date) AS first_purchase,
           max(transaction_date) AS last_purchase
    FROM tx GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank, *
FROM g ORDER BY total_spent DESC, customer_id LIMIT 20
