-- Reference result of the orphan purchases query, over the raw input tables.
SELECT * FROM purchase_log l
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = l.customer_id)
