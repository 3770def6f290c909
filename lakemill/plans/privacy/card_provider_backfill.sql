SELECT customer_id, credit_card_number, coalesce(provider, 'UNKNOWN') AS credit_card_provider
FROM cardholders
LEFT JOIN (VALUES ('4', 'VISA'), ('5', 'MASTERCARD'), ('3', 'AMEX'), ('6', 'DISCOVER')) AS providers(digit, provider)
    ON digit = credit_card_number[1]
