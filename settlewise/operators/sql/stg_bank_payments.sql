-- Loaded bank lines in the card shape.
{payment_models}
SELECT * FROM stg_bank
