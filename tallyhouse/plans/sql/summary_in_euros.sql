-- uses: player_ledger
SELECT month, country,
       sum(if(kind = 'deposit', coalesce(eur, 0), 0)) AS total_deposits_eur,
       sum(if(kind = 'withdrawal', coalesce(eur, 0), 0)) AS total_withdrawals_eur,
       sum(if(kind = 'bet', coalesce(eur, 0), 0)) AS total_bets_eur,
       count(*) - count(eur) AS unconverted_cnt
FROM (
    SELECT t.month, t.country, t.kind,
           if(t.currency = 'EUR', t.amount, round(t.amount_usd * nullif(e.rate_to_usd, 0), 2)) AS eur
    FROM player_ledger t
    ASOF LEFT JOIN (SELECT * FROM currency_rates WHERE currency = 'EUR') e ON e.date <= t.txn_date
)
GROUP BY ALL
