-- Reference result of the assign invoice line ids query, over the raw input tables.
SELECT row_number() OVER (ORDER BY InvoiceDate NULLS FIRST, Invoice NULLS FIRST, StockCode NULLS FIRST,
       Description NULLS FIRST, Quantity NULLS FIRST, Price NULLS FIRST, CustomerID NULLS FIRST, Country NULLS FIRST,
       TotalAmount NULLS FIRST) AS line_id, *
FROM invoice_lines
