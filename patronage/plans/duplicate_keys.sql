-- Reference result of the duplicate keys query, over the raw input tables.
SELECT 'shoppers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT x) AS distinct_rows
FROM (SELECT *, shoppers AS x FROM shoppers) GROUP BY 2 HAVING CAST(customer_id AS VARCHAR) IS NULL OR count(*) > 1
UNION ALL
SELECT 'purchase_log' AS table_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT x) AS distinct_rows
FROM (SELECT *, purchase_log AS x FROM purchase_log) GROUP BY 2 HAVING CAST(transaction_id AS VARCHAR) IS NULL OR count(*) > 1
UNION ALL
SELECT 'retail_receipts' AS table_name, CAST(TransactionID AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT x) AS distinct_rows
FROM (SELECT *, retail_receipts AS x FROM retail_receipts) GROUP BY 2 HAVING CAST(TransactionID AS VARCHAR) IS NULL OR count(*) > 1
UNION ALL
SELECT 'market_orders' AS table_name, order_id AS key_value, count(*) AS row_count, count(DISTINCT x) AS distinct_rows
FROM (SELECT *, market_orders AS x FROM market_orders) GROUP BY 2 HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'market_order_lines' AS table_name, order_id || '#' || CAST(order_item_id AS VARCHAR) AS key_value, count(*) AS row_count, count(DISTINCT x) AS distinct_rows
FROM (SELECT *, market_order_lines AS x FROM market_order_lines) GROUP BY 2 HAVING order_id || '#' || CAST(order_item_id AS VARCHAR) IS NULL OR count(*) > 1
