-- uses: new_transactions
SELECT kind, id, player_id, txn_date, provider_id, amount, currency, game_id, seq_no FROM new_transactions
