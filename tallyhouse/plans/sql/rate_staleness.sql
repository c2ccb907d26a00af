-- uses: usd_ledger
SELECT month, currency, count(*) AS txn_cnt,
       count(*) FILTER (txn_date = rate_date) AS same_day_cnt,
       count(*) FILTER (txn_date - rate_date BETWEEN 1 AND 3) AS carried_cnt,
       count(*) FILTER (txn_date - rate_date > 3) AS stale_cnt,
       count(*) FILTER (rate_date IS NULL) AS no_rate_cnt,
       max(txn_date - rate_date) AS max_age_days
FROM usd_ledger GROUP BY ALL
