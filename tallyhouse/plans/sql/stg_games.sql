-- uses: usd_ledger
SELECT id, player_id, txn_date, provider_id, amount, currency, rate_to_usd, amount_usd, game_id
FROM usd_ledger WHERE kind = 'bet'
