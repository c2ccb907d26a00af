-- uses: new_transactions
SELECT *, false AS inserted FROM transactions
UNION ALL
SELECT kind, id, player_id, txn_date, provider_id, amount, currency, if(kind = 'bet', game_id, NULL), true
FROM new_transactions
