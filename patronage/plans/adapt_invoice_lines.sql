-- Reference result of the adapt invoice lines query, over the raw input tables.
SELECT Invoice AS invoice, StockCode AS stock_code, CustomerID AS customer_id,
       InvoiceDate AS transaction_date, Quantity AS quantity, Price AS price, TotalAmount AS total_amount,
       Country AS country
FROM invoice_lines WHERE NOT starts_with(Invoice, 'C')
