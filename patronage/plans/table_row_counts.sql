-- Reference result of the table row counts query, over the raw input tables.
SELECT 'shoppers' AS table_name, count(*) AS row_count FROM shoppers
UNION ALL SELECT 'purchase_log' AS table_name, count(*) AS row_count FROM purchase_log
UNION ALL SELECT 'segment_actions' AS table_name, count(*) AS row_count FROM segment_actions
UNION ALL SELECT 'retail_members' AS table_name, count(*) AS row_count FROM retail_members
UNION ALL SELECT 'retail_receipts' AS table_name, count(*) AS row_count FROM retail_receipts
UNION ALL SELECT 'market_buyers' AS table_name, count(*) AS row_count FROM market_buyers
UNION ALL SELECT 'market_orders' AS table_name, count(*) AS row_count FROM market_orders
UNION ALL SELECT 'market_order_lines' AS table_name, count(*) AS row_count FROM market_order_lines
UNION ALL SELECT 'invoice_accounts' AS table_name, count(*) AS row_count FROM invoice_accounts
UNION ALL SELECT 'invoice_lines' AS table_name, count(*) AS row_count FROM invoice_lines
