-- Both staged feeds stacked and tagged.
{payment_models}
SELECT * FROM unioned
