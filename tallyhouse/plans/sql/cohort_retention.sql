-- uses: contributions
SELECT cohort_month, date_diff('month', cohort_month, month) AS month_offset, cohort_size,
       count(DISTINCT player_id) AS active_players, active_players / cohort_size AS retention,
       sum(deposited - withdrawn) AS net_usd
FROM contributions
JOIN (SELECT date_trunc('month', registration_date)::DATE AS cohort_month, count(*) AS cohort_size
      FROM players GROUP BY ALL) ON cohort_month = date_trunc('month', registration_date)
WHERE month >= cohort_month
GROUP BY cohort_month, month, cohort_size
