-- Missing cells per table and column (NULL, or NaN in floating columns).
WITH c AS (
    SELECT 'shoppers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "age" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gender" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'customer_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_type" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'registration_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "registration_date" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'annual_income_k' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "annual_income_k" IS NULL OR isnan("annual_income_k")) AS missing FROM shoppers
    UNION ALL SELECT 'shoppers' AS table_name, 'spending_score_1_100' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "spending_score_1_100" IS NULL) AS missing FROM shoppers
    UNION ALL SELECT 'purchase_log' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "transaction_id" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'transaction_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "transaction_date" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'product_category' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "product_category" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "price" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "quantity" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'payment_method' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "payment_method" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "status" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'total_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "total_amount" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'purchase_log' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "loaded_at" IS NULL) AS missing FROM purchase_log
    UNION ALL SELECT 'segment_actions' AS table_name, 'segment' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "segment" IS NULL) AS missing FROM segment_actions
    UNION ALL SELECT 'segment_actions' AS table_name, 'action' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "action" IS NULL) AS missing FROM segment_actions
    UNION ALL SELECT 'retail_members' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "CustomerID" IS NULL) AS missing FROM retail_members
    UNION ALL SELECT 'retail_members' AS table_name, 'Gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Gender" IS NULL) AS missing FROM retail_members
    UNION ALL SELECT 'retail_members' AS table_name, 'Age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Age" IS NULL) AS missing FROM retail_members
    UNION ALL SELECT 'retail_members' AS table_name, 'Annual_Income_k' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Annual_Income_k" IS NULL OR isnan("Annual_Income_k")) AS missing FROM retail_members
    UNION ALL SELECT 'retail_members' AS table_name, 'Spending_Score_1_100' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Spending_Score_1_100" IS NULL) AS missing FROM retail_members
    UNION ALL SELECT 'retail_receipts' AS table_name, 'TransactionID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "TransactionID" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "CustomerID" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'TransactionDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "TransactionDate" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'ProductCategory' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ProductCategory" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'Amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Amount" IS NULL OR isnan("Amount")) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'Quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Quantity" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'PaymentMethod' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "PaymentMethod" IS NULL) AS missing FROM retail_receipts
    UNION ALL SELECT 'retail_receipts' AS table_name, 'TotalAmount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "TotalAmount" IS NULL OR isnan("TotalAmount")) AS missing FROM retail_receipts
    UNION ALL SELECT 'market_buyers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS missing FROM market_buyers
    UNION ALL SELECT 'market_buyers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_unique_id" IS NULL) AS missing FROM market_buyers
    UNION ALL SELECT 'market_buyers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_zip_code_prefix" IS NULL) AS missing FROM market_buyers
    UNION ALL SELECT 'market_buyers' AS table_name, 'customer_city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_city" IS NULL) AS missing FROM market_buyers
    UNION ALL SELECT 'market_buyers' AS table_name, 'customer_state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_state" IS NULL) AS missing FROM market_buyers
    UNION ALL SELECT 'market_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_id" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "customer_id" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'order_status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_status" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'order_purchase_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_purchase_date" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_approved_at" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_delivered_carrier_date" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_delivered_customer_date" IS NULL) AS missing FROM market_orders
    UNION ALL SELECT 'market_order_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_id" IS NULL) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "order_item_id" IS NULL) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "product_id" IS NULL) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "seller_id" IS NULL) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "shipping_limit_date" IS NULL) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "price" IS NULL OR isnan("price")) AS missing FROM market_order_lines
    UNION ALL SELECT 'market_order_lines' AS table_name, 'freight_value' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "freight_value" IS NULL OR isnan("freight_value")) AS missing FROM market_order_lines
    UNION ALL SELECT 'invoice_accounts' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "CustomerID" IS NULL) AS missing FROM invoice_accounts
    UNION ALL SELECT 'invoice_accounts' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Country" IS NULL) AS missing FROM invoice_accounts
    UNION ALL SELECT 'invoice_lines' AS table_name, 'Invoice' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Invoice" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'StockCode' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "StockCode" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'Description' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Description" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'Quantity' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Quantity" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'InvoiceDate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "InvoiceDate" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'Price' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Price" IS NULL OR isnan("Price")) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "CustomerID" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Country" IS NULL) AS missing FROM invoice_lines
    UNION ALL SELECT 'invoice_lines' AS table_name, 'TotalAmount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "TotalAmount" IS NULL OR isnan("TotalAmount")) AS missing FROM invoice_lines
)
SELECT *, sum(missing) OVER (PARTITION BY table_name) AS table_missing FROM c
