-- uses: usd_ledger
SELECT kind, id, txn_date, amount, currency,
       CASE WHEN currency NOT IN (SELECT currency FROM currency_rates) THEN 'unknown_currency'
            WHEN rate_date IS NULL THEN 'before_first_rate' ELSE 'zero_rate' END AS reason
FROM usd_ledger WHERE amount_usd IS NULL
