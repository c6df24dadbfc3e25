-- Reference result of the category performance query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
g AS (SELECT product_category, count(*) AS n, sum(total_amount) AS revenue, count(total_amount) AS n_amt FROM p GROUP BY 1)
SELECT product_category, n AS transaction_count, revenue AS total_revenue,
       CAST(revenue AS DOUBLE) / n_amt AS avg_transaction_value,
       (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0) AS percentage
FROM g
