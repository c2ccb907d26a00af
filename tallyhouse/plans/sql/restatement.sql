-- The mart under the stored rates against the mart under other_rates, which the caller defines.
WITH restated AS (
    WITH currency_rates AS (FROM other_rates),
         usd_ledger AS ({usd_ledger}),
         player_ledger AS ({player_ledger})
    {contributions}
)
SELECT o.month, o.country,
       count(*) FILTER (o.amount_usd IS DISTINCT FROM n.amount_usd) AS repriced_cnt,
       sum(n.deposited - o.deposited) AS deposits_change_usd,
       sum(n.withdrawn - o.withdrawn) AS withdrawals_change_usd,
       sum(n.staked - o.staked) AS bets_change_usd,
       sum(o.deposited - o.withdrawn) AS old_net_usd,
       sum(n.deposited - n.withdrawn) AS new_net_usd
FROM contributions o JOIN restated n USING (kind, id)
GROUP BY ALL
HAVING repriced_cnt > 0
