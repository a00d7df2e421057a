-- The customer master as stored.
SELECT * FROM customer_records
