WITH bought AS (
  SELECT DISTINCT CAST(CustomerID AS VARCHAR) AS customer_id, StockCode AS stock_code
  FROM invoice_lines
  WHERE NOT starts_with(Invoice, 'C') AND CustomerID IS NOT NULL AND Quantity > 0
    AND regexp_matches(StockCode, '[0-9]')
), buyers AS (
  SELECT stock_code, count(*) AS n FROM bought GROUP BY stock_code
), pairs AS (
  SELECT a.stock_code AS i, b.stock_code AS j, count(*) AS n
  FROM bought a JOIN bought b USING (customer_id)
  WHERE a.stock_code <> b.stock_code
  GROUP BY 1, 2
), similar_products AS (
  SELECT i, j, CAST(pairs.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS DECIMAL(20, 18)) AS similarity
  FROM pairs JOIN buyers x ON x.stock_code = i JOIN buyers y ON y.stock_code = j
), scores AS (
  SELECT customer_id, j AS stock_code, CAST(round(sum(similarity), 6) AS DOUBLE) AS score
  FROM bought JOIN similar_products ON i = stock_code
  GROUP BY ALL
), ranked AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS INTEGER) AS rank,
         stock_code, score
  FROM scores ANTI JOIN bought USING (customer_id, stock_code)
  WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
