-- uses: transactions
SELECT kind, min(id) AS first_id, max(id) AS last_id, player_id, txn_date, provider_id, amount, currency,
       count(*) AS row_cnt, sum(amount) - amount AS excess_amount
FROM transactions WHERE kind <> 'bet'
GROUP BY kind, player_id, txn_date, provider_id, amount, currency HAVING count(*) > 1
