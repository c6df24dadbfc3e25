-- Current version of every transaction: the row with the latest loaded_at.
SELECT * FROM purchase_log
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
