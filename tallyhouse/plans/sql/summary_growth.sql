-- uses: monthly_summary
WITH series AS (
    SELECT month, country, coalesce(total_deposits_usd, 0) AS total_deposits_usd, coalesce(net_usd, 0) AS net_usd
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM monthly_summary)
    JOIN (SELECT DISTINCT country FROM monthly_summary) ON true
    LEFT JOIN monthly_summary USING (month, country)
)
SELECT s.*, sum(s.net_usd) OVER (PARTITION BY s.country ORDER BY s.month) AS cumulative_net_usd,
       (s.total_deposits_usd - m.total_deposits_usd) / m.total_deposits_usd AS mom_growth,
       (s.total_deposits_usd - y.total_deposits_usd) / y.total_deposits_usd AS yoy_growth
FROM series s
LEFT JOIN series m ON m.country = s.country AND m.month = s.month - INTERVAL 1 MONTH AND m.total_deposits_usd > 0
LEFT JOIN series y ON y.country = s.country AND y.month = s.month - INTERVAL 1 YEAR AND y.total_deposits_usd > 0
