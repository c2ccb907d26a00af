-- uses: transactions
SELECT kind, id, 'non_positive_amount' AS rule, player_id, txn_date FROM transactions WHERE amount <= 0
UNION ALL
SELECT kind, t.id, 'before_registration', player_id, txn_date
FROM transactions t JOIN players p ON p.id = t.player_id WHERE txn_date < registration_date
UNION ALL
SELECT kind, t.id, 'provider_mismatch', player_id, txn_date
FROM transactions t JOIN games_map g ON g.id = t.game_id WHERE t.provider_id <> g.provider_id
