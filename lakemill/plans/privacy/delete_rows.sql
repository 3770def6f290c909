SELECT customer_id, last_name, credit_card_expiry, updated_at
FROM cardholders
WHERE credit_card_expiry IS NULL OR credit_card_expiry >= DATE '2025-09-01'
