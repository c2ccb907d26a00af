-- The three tables of transactions in one shape.
SELECT 'deposit' AS kind, id, player_id, deposit_date AS txn_date, provider_id, amount, currency,
       NULL::BIGINT AS game_id
FROM deposits
UNION ALL
SELECT 'withdrawal', id, player_id, withdrawal_date, provider_id, amount, currency, NULL FROM withdrawals
UNION ALL
SELECT 'bet', id, player_id, game_date, provider_id, amount, currency, game_id FROM games
