-- uses: complete_transactions, insert_rates_if_absent
WITH transactions AS (FROM complete_transactions), currency_rates AS (FROM insert_rates_if_absent)
SELECT seq_no, kind, id, txn_date, amount, currency, rate_to_usd, amount_usd FROM ({usd_ledger})
