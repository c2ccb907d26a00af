-- uses: usd_ledger
WITH stretches AS (
    SELECT *, sum(amount_usd) OVER (PARTITION BY player_id, kind ORDER BY txn_date, id) AS upper_end,
           upper_end - amount_usd AS lower_end
    FROM usd_ledger WHERE kind <> 'bet' AND amount_usd > 0
)
SELECT w.id AS withdrawal_id, d.id AS deposit_id, w.player_id,
       (least(w.upper_end, d.upper_end) - greatest(w.lower_end, d.lower_end))::DECIMAL(25, 2) AS matched_usd,
       w.txn_date - d.txn_date AS days_held
FROM stretches w
JOIN stretches d ON d.player_id = w.player_id AND d.lower_end < w.upper_end AND w.lower_end < d.upper_end
WHERE w.kind = 'withdrawal' AND d.kind = 'deposit'
