-- Reference result of the adapt marketplace orders query, over the raw input tables.
SELECT l.order_id, l.order_item_id, o.customer_id, o.order_purchase_date AS transaction_date,
       o.order_status, l.product_id, l.seller_id, l.price, l.freight_value, l.price + l.freight_value AS total_amount
FROM market_order_lines l JOIN market_orders o USING (order_id)
