-- uses: complete_transactions
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_cnt,
       count(*) FILTER (seq_no NOT IN (SELECT seq_no FROM complete_transactions)) AS incomplete_cnt,
       count(*) FILTER (currency NOT IN ('USD', 'EUR', 'GBP', 'RUB')) AS bad_currency_cnt,
       count(*) FILTER (amount < 0) AS negative_cnt,
       count(provider_id) FILTER (provider_id NOT IN (SELECT id FROM providers_map)) AS unknown_provider_cnt
FROM txn_feed GROUP BY 1
