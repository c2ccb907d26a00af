-- uses: contributions
SELECT month, country, currency,
       sum(amount * is_deposit) AS deposits_amount, sum(amount * is_withdrawal) AS withdrawals_amount,
       sum(amount * is_bet) AS bets_amount,
       sum(deposited) AS total_deposits_usd, sum(withdrawn) AS total_withdrawals_usd,
       sum(staked) AS total_bets_usd, sum(deposited - withdrawn) AS net_usd,
       sum(is_deposit)::BIGINT AS deposits_cnt, sum(is_withdrawal)::BIGINT AS withdrawals_cnt,
       sum(is_bet)::BIGINT AS bets_cnt
FROM contributions GROUP BY ALL
