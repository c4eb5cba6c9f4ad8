-- Every payment with has_amount, region and band.
{payment_models}
SELECT * FROM fct_payments
