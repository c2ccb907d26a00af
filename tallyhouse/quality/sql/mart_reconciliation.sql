-- uses: usd_ledger
SELECT month, kind, count(*) AS source_cnt, coalesce(sum(amount_usd), 0) AS source_usd,
       count(*) FILTER (p.id IS NULL) AS orphan_cnt, coalesce(sum(amount_usd) FILTER (p.id IS NULL), 0) AS orphan_usd,
       count(p.id) AS mart_cnt, coalesce(sum(amount_usd) FILTER (p.id IS NOT NULL), 0) AS mart_usd,
       count(p.id) FILTER (amount_usd IS NULL) AS unconverted_cnt
FROM usd_ledger t LEFT JOIN players p ON p.id = t.player_id
GROUP BY ALL
