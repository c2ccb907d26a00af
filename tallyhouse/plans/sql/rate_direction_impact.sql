-- uses: usd_ledger
SELECT kind, currency, count(*) AS txn_cnt, sum(amount_usd) AS divided_usd,
       sum(round(amount::DECIMAL(20, 2) * rate_to_usd, 2)) AS multiplied_usd,
       multiplied_usd - divided_usd AS difference_usd
FROM usd_ledger WHERE rate_to_usd <> 0 GROUP BY kind, currency
