WITH sightings AS (
    SELECT id, registration_type, country, NULL::BIGINT AS seq_no, NULL::TIMESTAMP AS received_at FROM players
    UNION ALL
    SELECT id, registration_type, country, seq_no, received_at FROM player_feed WHERE COLUMNS(*) IS NOT NULL
), versions AS (
    FROM sightings
    QUALIFY [registration_type, country] IS DISTINCT FROM
            lag([registration_type, country]) OVER (PARTITION BY id ORDER BY seq_no NULLS FIRST)
)
SELECT id AS player_id, row_number() OVER in_order AS version_no, registration_type, country,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY seq_no NULLS FIRST)
