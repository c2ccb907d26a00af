-- uses: transactions
-- Every wallet's balance is worked out anew for every month.
WITH movements AS (
    SELECT player_id, currency, txn_date AS day, if(kind = 'deposit', amount, -amount) AS amount FROM transactions
    UNION ALL
    SELECT player_id, currency, payout_date, p.amount FROM payouts p JOIN games g ON g.id = p.bet_id
), calendar AS (
    SELECT currency, unnest(generate_series(first, (SELECT max(day) FROM movements), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT currency, date_trunc('month', min(day)) AS first FROM movements GROUP BY ALL)
), balances AS (
    SELECT month, currency, player_id, sum(amount) AS balance
    FROM calendar JOIN movements USING (currency)
    WHERE day <= last_day(month)
    GROUP BY ALL
), sides AS (
    SELECT month, currency, side, count(*) FILTER (sign(balance) = side) AS cnt,
           coalesce(sum(balance) FILTER (sign(balance) = side), 0) AS amount
    FROM (SELECT *, unnest([1, -1]) AS side FROM balances)
    GROUP BY month, currency, side
), closed AS (
    SELECT s.*, (amount * 100)::HUGEINT AS cents, (r.rate_to_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros,
           ((sign(cents) * sign(micros) * ((2000000 * abs(cents) + abs(micros)) // nullif(2 * abs(micros), 0)))
                ::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS usd
    FROM sides s ASOF LEFT JOIN currency_rates r ON r.currency = s.currency AND r.date <= last_day(s.month)
)
SELECT month, currency, o.cnt AS owed_cnt, o.amount AS owed_amount, o.usd AS owed_usd,
       d.cnt AS overdrawn_cnt, d.amount AS overdrawn_amount, d.usd AS overdrawn_usd
FROM closed o JOIN closed d USING (month, currency)
WHERE o.side = 1 AND d.side = -1
