-- uses: transactions
-- DuckDB divides decimals as doubles, so the dollars are worked out in whole numbers.
SELECT * EXCLUDE (cents, micros),
       ((sign(cents) * sign(micros) * ((2000000 * abs(cents) + abs(micros)) // nullif(2 * abs(micros), 0)))
            ::DECIMAL(30, 0) * 0.01)::DECIMAL(25, 2) AS amount_usd,
       CASE kind WHEN 'deposit' THEN amount_usd WHEN 'withdrawal' THEN -amount_usd END AS inflow_usd
FROM (
    SELECT t.*, date_trunc('month', t.txn_date)::DATE AS month, r.date AS rate_date, r.rate_to_usd,
           (t.amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           (r.rate_to_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros
    FROM transactions t
    ASOF LEFT JOIN currency_rates r ON r.currency = t.currency AND r.date <= t.txn_date
)
