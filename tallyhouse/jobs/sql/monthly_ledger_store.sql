-- uses: usd_ledger
SELECT kind, month, count(*) AS row_cnt, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(amount_usd), 0) AS total_usd, count(*) - count(amount_usd) AS unconverted_cnt
FROM usd_ledger GROUP BY ALL
