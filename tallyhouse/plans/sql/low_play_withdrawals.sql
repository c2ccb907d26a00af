-- uses: usd_ledger
SELECT w.id AS withdrawal_id, w.player_id, w.txn_date AS withdrawal_date, w.amount_usd,
       coalesce(sum(t.usd) FILTER (t.kind = 'deposit'), 0) AS deposits_30d_usd,
       coalesce(sum(t.usd) FILTER (t.kind = 'bet'), 0) AS bets_30d_usd
FROM usd_ledger w
JOIN (SELECT player_id, txn_date, kind, sum(amount_usd) AS usd FROM usd_ledger GROUP BY ALL) t
    ON t.player_id = w.player_id AND t.txn_date BETWEEN w.txn_date - 29 AND w.txn_date
WHERE w.kind = 'withdrawal'
GROUP BY ALL
HAVING deposits_30d_usd > 0 AND bets_30d_usd * 10 < deposits_30d_usd
