WITH entries AS (
    WITH transactions AS (
        SELECT 'bet' AS kind, player_id, game_date AS txn_date, amount, currency, provider_id, game_id FROM games
        UNION ALL
        SELECT 'payout', player_id, payout_date, p.amount, currency, provider_id, game_id
        FROM payouts p JOIN games g ON g.id = p.bet_id
    )
    {usd_ledger}
)
SELECT month, country, provider_id, game_id,
       coalesce(sum(amount_usd) FILTER (kind = 'bet'), 0) AS stakes_usd,
       coalesce(sum(amount_usd) FILTER (kind = 'payout'), 0) AS winnings_usd,
       stakes_usd - winnings_usd AS revenue_usd,
       if(stakes_usd > 0, winnings_usd::DOUBLE / stakes_usd::DOUBLE, NULL) AS return_to_player,
       count(*) FILTER (kind = 'bet') AS bets_cnt, count(*) FILTER (kind = 'payout') AS payouts_cnt
FROM entries JOIN players p ON p.id = player_id
GROUP BY month, country, provider_id, game_id
