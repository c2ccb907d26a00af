-- uses: player_ledger
-- What each transaction adds to each of the mart's measures.
SELECT *,
       (kind = 'deposit')::INT AS is_deposit,
       (kind = 'withdrawal')::INT AS is_withdrawal,
       (kind = 'bet')::INT AS is_bet,
       coalesce(amount_usd, 0) * is_deposit AS deposited,
       coalesce(amount_usd, 0) * is_withdrawal AS withdrawn,
       coalesce(amount_usd, 0) * is_bet AS staked
FROM player_ledger
