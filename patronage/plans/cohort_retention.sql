-- Reference result of the cohort retention query, over the raw input tables.
WITH p AS (
    SELECT * FROM purchase_log
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
c AS (
    SELECT customer_id, min(transaction_date) AS f, max(transaction_date) AS l, count(*) AS rows_
    FROM p WHERE customer_id IS NOT NULL GROUP BY customer_id
),
c2 AS (SELECT CAST(year(f) * 100 + month(f) AS INTEGER) AS cohort_month, CAST(l AS DATE) - CAST(f AS DATE) AS span, rows_ FROM c),
g AS (
    SELECT cohort_month, count(*) AS n,
           count(*) FILTER (WHERE span > 30) AS r30, count(*) FILTER (WHERE span > 90) AS r90,
           count(*) FILTER (WHERE span > 180) AS r180, sum(rows_) AS rws
    FROM c2 GROUP BY cohort_month
)
SELECT cohort_month, n AS cohort_size, r30 AS retained_30_days, r90 AS retained_90_days, r180 AS retained_180_days,
       (sign(rws) * ((200 * abs(rws) + n) // (2 * n)) / 100.0) AS avg_transactions_per_customer
FROM g
