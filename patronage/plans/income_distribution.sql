-- Reference result of the income distribution query, over the raw input tables.
WITH g AS (SELECT CASE WHEN Annual_Income_k < 30 THEN 'Low Income (<$30k)' WHEN Annual_Income_k <= 60 THEN 'Medium Income ($30k-$60k)' WHEN Annual_Income_k <= 100 THEN 'High Income ($60k-$100k)' ELSE 'Very High Income ($100k+)' END AS income_group, count(*) AS n FROM retail_members WHERE Annual_Income_k IS NOT NULL GROUP BY 1)
SELECT income_group, n AS customer_count, (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0) AS percentage FROM g
