-- Reference result of the gender distribution query, over the raw input tables.
WITH g AS (SELECT Gender AS gender, count(*) AS n FROM retail_members WHERE Gender IS NOT NULL GROUP BY 1)
SELECT gender, n AS customer_count, (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0) AS percentage FROM g
