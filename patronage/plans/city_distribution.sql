-- Reference result of the city distribution query, over the raw input tables.
WITH shop AS (
    SELECT * FROM shoppers
    QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
),
g AS (SELECT city, count(*) AS n FROM shop GROUP BY city)
SELECT city, n AS customer_count, (((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0) AS percentage FROM g
