-- Card lines that load.
{payment_models}
SELECT * FROM raw_card
