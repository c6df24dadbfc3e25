-- Reference result of the age distribution query, over the raw input tables.
WITH g AS (SELECT CASE WHEN Age < 25 THEN '18-24' WHEN Age < 35 THEN '25-34' WHEN Age < 45 THEN '35-44' WHEN Age < 55 THEN '45-54' ELSE '55+' END AS age_group, count(*) AS n FROM retail_members WHERE Age IS NOT NULL GROUP BY 1)
SELECT age_group, n AS customer_count, (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0) AS percentage FROM g
