WITH RECURSIVE rare AS (
    FROM (SELECT DISTINCT deposit_date, provider_id, amount, currency, player_id FROM deposits)
    QUALIFY count(*) OVER (PARTITION BY deposit_date, provider_id, amount, currency) BETWEEN 2 AND 5
), links AS (
    SELECT a.player_id, b.player_id AS partner
    FROM rare a JOIN rare b USING (deposit_date, provider_id, amount, currency)
    WHERE a.player_id <> b.player_id
    GROUP BY ALL HAVING count(*) >= 2
), reachable AS (
    SELECT player_id, player_id AS other FROM links
    UNION
    SELECT r.player_id, l.partner FROM reachable r JOIN links l ON l.player_id = r.other
)
SELECT player_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.player_id = r.player_id) AS links_cnt
FROM reachable r GROUP BY player_id
