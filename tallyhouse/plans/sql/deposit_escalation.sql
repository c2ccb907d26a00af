-- uses: usd_ledger
WITH months AS (
    SELECT player_id, month, count(*) AS deposits_cnt, sum(amount_usd) AS deposits_usd
    FROM usd_ledger WHERE kind = 'deposit' AND amount_usd > 0 GROUP BY ALL
)
SELECT m.*, ((((sum(e.deposits_usd) * 100)::HUGEINT + 1) // 3)::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS usual_usd
FROM months m JOIN months e ON e.player_id = m.player_id AND date_diff('month', e.month, m.month) BETWEEN 1 AND 3
GROUP BY m.player_id, m.month, m.deposits_cnt, m.deposits_usd
HAVING count(*) >= 2 AND m.deposits_usd >= greatest(500, sum(e.deposits_usd))
