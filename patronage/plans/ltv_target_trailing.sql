-- Reference result of the ltv target trailing query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
tw AS (
    SELECT customer_id, count(*) AS c, sum(CAST(total_amount AS DOUBLE)) AS spend
    FROM p
    WHERE customer_id IS NOT NULL
      AND transaction_date >= (SELECT max(transaction_date) FROM p) - INTERVAL 365 DAY
    GROUP BY customer_id
),
target AS (
    SELECT s.customer_id, coalesce(tw.c, 0) AS window_rows,
           CASE WHEN coalesce(tw.c, 0) = 0 THEN 0.0
                ELSE greatest(0.0, coalesce(tw.spend, 0.0) / 12.0 * 365 / 30.0
                     * CASE WHEN tw.c >= 10 THEN 1.2 WHEN tw.c >= 5 THEN 1.0 ELSE 0.8 END) END AS ltv_target
    FROM (SELECT DISTINCT customer_id FROM shoppers) s LEFT JOIN tw USING (customer_id)
)
SELECT customer_id, window_rows, ltv_target FROM target
