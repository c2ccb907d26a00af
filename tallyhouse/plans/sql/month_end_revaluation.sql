-- uses: usd_ledger
WITH booked AS (
    SELECT month, currency, sum(if(kind = 'deposit', amount, -amount)) AS net_amount, sum(inflow_usd) AS booked_usd
    FROM usd_ledger WHERE inflow_usd IS NOT NULL GROUP BY ALL
), closed AS (
    SELECT b.*, r.rate_to_usd AS closing_rate, (net_amount * 100)::HUGEINT AS cents,
           (r.rate_to_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS micros
    FROM booked b ASOF JOIN currency_rates r ON r.currency = b.currency AND r.date <= last_day(b.month)
)
SELECT * EXCLUDE (cents, micros),
       ((sign(cents) * sign(micros) * ((2000000 * abs(cents) + abs(micros)) // nullif(2 * abs(micros), 0)))
            ::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS revalued_usd,
       revalued_usd - booked_usd AS gain_usd
FROM closed
