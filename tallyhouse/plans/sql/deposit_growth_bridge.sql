-- uses: contributions
WITH months AS (
    SELECT player_id, country, month, sum(deposited) AS usd, month = min(month) OVER (PARTITION BY player_id) AS is_new
    FROM contributions WHERE kind = 'deposit' GROUP BY player_id, country, month
), earlier AS (
    SELECT player_id, country, (month + INTERVAL 1 MONTH)::DATE AS month, usd AS earlier_usd FROM months
)
SELECT month, country,
       coalesce(sum(earlier_usd), 0) AS previous_usd,
       coalesce(sum(usd) FILTER (is_new), 0) AS new_usd,
       coalesce(sum(usd) FILTER (NOT is_new AND earlier_usd IS NULL), 0) AS returned_usd,
       sum(greatest(usd - earlier_usd, 0)) AS increased_usd,
       sum(least(usd - earlier_usd, 0)) AS decreased_usd,
       coalesce(-sum(earlier_usd) FILTER (usd IS NULL), 0) AS stopped_usd,
       coalesce(sum(usd), 0) AS total_deposits_usd
FROM months FULL JOIN earlier USING (player_id, country, month)
WHERE month <= (SELECT max(deposit_date) FROM deposits)
GROUP BY ALL
