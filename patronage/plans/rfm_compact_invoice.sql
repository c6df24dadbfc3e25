-- Reference result of the rfm compact invoice query, over the raw input tables.
WITH tx AS (
    SELECT CustomerID AS customer_id, InvoiceDate AS transaction_date, TotalAmount AS total_amount
    FROM invoice_lines WHERE NOT starts_with(Invoice, 'C')
),
cm AS (
    SELECT customer_id,
           CAST((epoch_us((SELECT max(transaction_date) FROM tx)) - epoch_us(max(transaction_date))) // 86400000000 AS INTEGER) AS recency,
           count(*) AS frequency,
           CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS monetary
    FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
),
edges AS (
    SELECT count(*) AS n_,
           min(recency) AS r_min, max(recency) AS r_max,
           min(frequency) AS f_min, max(frequency) AS f_max,
           min(monetary) AS m_min, max(monetary) AS m_max,
           len(list_distinct(quantile_cont(recency, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) = 6
           AND len(list_distinct(quantile_cont(frequency, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) = 6
           AND len(list_distinct(quantile_cont(monetary, [0, 0.2, 0.4, 0.6, 0.8, 1.0]))) = 6
           AND count(*) > 1 AS use_quantiles
    FROM cm
),
cb AS (
    SELECT cm.*, e.*,
           rank() OVER (ORDER BY recency) - 1 AS b_r,
           rank() OVER (ORDER BY frequency) - 1 AS b_f,
           rank() OVER (ORDER BY monetary) - 1 AS b_m
    FROM cm, edges e
),
cs AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(CASE WHEN use_quantiles THEN 6 - greatest(1, (5 * b_r + n_ - 2) // (n_ - 1))
                     WHEN r_min = r_max THEN 3
                     ELSE 6 - greatest(1, (5 * (recency - r_min) + (r_max - r_min) - 1) // (r_max - r_min)) END AS INTEGER) AS r_score,
           CAST(CASE WHEN use_quantiles THEN greatest(1, (5 * b_f + n_ - 2) // (n_ - 1))
                     WHEN f_min = f_max THEN 3
                     ELSE greatest(1, (5 * (frequency - f_min) + (f_max - f_min) - 1) // (f_max - f_min)) END AS INTEGER) AS f_score,
           CAST(CASE WHEN use_quantiles THEN greatest(1, (5 * b_m + n_ - 2) // (n_ - 1))
                     WHEN m_min = m_max THEN 3
                     ELSE greatest(1, ceil(5 * (monetary - m_min) / (m_max - m_min))) END AS INTEGER) AS m_score
    FROM cb
),
cs2 AS (SELECT *, r_score + f_score + m_score AS rfm_score FROM cs),
cs3 AS (SELECT *, CASE WHEN rfm_score >= 13 THEN 'High-Value' WHEN rfm_score >= 11 THEN 'Loyal'
                WHEN rfm_score >= 9 THEN 'At-Risk' WHEN rfm_score >= 7 THEN 'New' ELSE 'Lost' END AS segment FROM cs2),
comp AS (SELECT *, CASE segment WHEN 'High-Value' THEN 1 WHEN 'Loyal' THEN 2 WHEN 'At-Risk' THEN 3
                WHEN 'New' THEN 4 WHEN 'Lost' THEN 5 END AS segment_priority FROM cs3)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, CAST(rfm_score AS INTEGER) AS rfm_score, segment, segment_priority FROM comp
