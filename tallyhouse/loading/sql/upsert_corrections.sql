-- uses: complete_transactions, transactions
WITH latest AS (
    SELECT kind, id, player_id, txn_date, provider_id, amount, currency, if(kind = 'bet', game_id, NULL) AS game_id
    FROM complete_transactions
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq_no DESC) = 1
), changed AS (
    FROM latest EXCEPT FROM transactions
)
SELECT *, 'unchanged' AS outcome FROM transactions ANTI JOIN changed USING (kind, id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN transactions USING (kind, id)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN transactions USING (kind, id)
