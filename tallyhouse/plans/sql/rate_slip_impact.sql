-- uses: contributions
WITH positive AS (
    FROM currency_rates WHERE rate_to_usd > 0
), other_rates AS (
    FROM positive
    EXCEPT
    SELECT r.* FROM positive r
    ASOF JOIN positive b ON b.currency = r.currency AND b.date < r.date
    ASOF JOIN positive a ON a.currency = r.currency AND a.date > r.date
    WHERE r.rate_to_usd > 2::DECIMAL(20, 0) * greatest(a.rate_to_usd, b.rate_to_usd)
       OR 2::DECIMAL(20, 0) * r.rate_to_usd < least(a.rate_to_usd, b.rate_to_usd)
)
FROM ({restatement})
