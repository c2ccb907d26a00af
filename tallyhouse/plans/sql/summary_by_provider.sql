-- uses: contributions
SELECT month, country, provider_id, provider_name,
       sum(deposited) AS total_deposits_usd, sum(withdrawn) AS total_withdrawals_usd,
       sum(staked) AS total_bets_usd, sum(deposited - withdrawn) AS net_usd,
       sum(is_deposit)::BIGINT AS deposits_cnt, sum(is_withdrawal)::BIGINT AS withdrawals_cnt,
       sum(is_bet)::BIGINT AS bets_cnt
FROM contributions t LEFT JOIN providers_map p ON p.id = t.provider_id
GROUP BY ALL
