-- uses: player_ledger
SELECT kind, id, month, player_id, country, amount_usd FROM player_ledger
