-- uses: first_versions
SELECT kind, id, player_id, txn_date, provider_id, amount, currency, game_id, seq_no, copies FROM first_versions
