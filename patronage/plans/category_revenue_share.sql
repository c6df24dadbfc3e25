-- Reference result of the category revenue share query, over the raw input tables.
WITH g AS (
    SELECT ProductCategory AS product_category, count(*) AS n, sum(TotalAmount) AS revenue, avg(TotalAmount) AS mean_
    FROM retail_receipts WHERE ProductCategory IS NOT NULL GROUP BY 1
)
SELECT product_category, n AS transaction_count, revenue AS total_revenue, mean_ AS avg_transaction_value,
       round(revenue * 100 / sum(revenue) OVER (), 2) AS revenue_percentage
FROM g
