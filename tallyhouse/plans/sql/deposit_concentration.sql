-- uses: player_ledger
WITH ranked AS (
    SELECT country, sum(amount_usd) AS usd, count(*) OVER (PARTITION BY country) AS n,
           row_number() OVER (PARTITION BY country ORDER BY sum(amount_usd)) AS i
    FROM player_ledger WHERE kind = 'deposit' GROUP BY country, player_id HAVING usd > 0
)
SELECT country, n AS depositors, sum(usd) AS total_deposits_usd,
       sum(usd) FILTER (i > n - ceil(n / 100)) / sum(usd) AS top_percent_share,
       sum((2 * i - n - 1) * usd) / (n * sum(usd)) AS gini
FROM ranked GROUP BY country, n
