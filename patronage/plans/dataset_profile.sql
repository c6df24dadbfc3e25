-- One-row profile: distinct customers, current purchases, revenue and mean amount, the most common non-null category (smallest on a tie) and customers per type.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT * FROM shoppers
    QUALIFY row_number() OVER (PARTITION BY customer_id) = 1
),
cat AS (
    SELECT product_category, count(*) AS n FROM p
    WHERE product_category IS NOT NULL GROUP BY product_category
),
types AS (SELECT customer_type, count(*) AS n FROM c GROUP BY customer_type)
SELECT (SELECT count(*) FROM c) AS customers,
       (SELECT count(*) FROM p) AS transactions,
       (SELECT CAST(sum(total_amount) AS DECIMAL(18,2)) FROM p) AS total_revenue,
       (SELECT CAST(sum(total_amount) AS DOUBLE) / count(total_amount) FROM p) AS avg_amount,
       (SELECT product_category FROM cat ORDER BY n DESC, product_category ASC LIMIT 1) AS top_category,
       (SELECT map_from_entries(list(struct_pack(k := customer_type, v := n))) FROM types) AS customers_by_type
