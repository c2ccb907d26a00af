-- uses: monthly_summary
SELECT * FROM monthly_summary ORDER BY month, country LIMIT 20
