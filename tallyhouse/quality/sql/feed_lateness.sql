-- uses: new_transactions
SELECT received_date, kind, count(*) AS txn_cnt,
       count(*) FILTER (received_date < txn_date) AS early_cnt,
       count(*) FILTER (received_date = txn_date) AS same_day_cnt,
       count(*) FILTER (received_date > txn_date) AS late_cnt,
       count(*) FILTER (date_diff('month', txn_date, received_date) > 0) AS past_month_cnt,
       max(received_date - txn_date) AS max_delay_days
FROM (SELECT *, received_at::DATE AS received_date FROM new_transactions)
GROUP BY ALL
