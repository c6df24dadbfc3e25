-- Daily purchases, customers, revenue and late rows over current transaction versions.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(transaction_date AS DATE) AS purchase_day, count(*) AS purchases,
       count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE loaded_at > transaction_date + INTERVAL 24 HOUR) AS late_rows
FROM p GROUP BY 1
