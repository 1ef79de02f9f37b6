WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT 'email:' || nullif(lower(user_email), '') AS email,
        if(vendor LIKE 'anthropic%', 'anthropic:', 'openai:') || nullif(user_id, '') AS account
    FROM {{message_events}}
), links AS (
    SELECT email AS here, account AS there FROM pairs UNION SELECT account, email FROM pairs
), connected AS (
    SELECT here AS identifier, here AS other FROM links WHERE here IS NOT NULL
    UNION
    SELECT identifier, there FROM connected JOIN links ON here = other WHERE there IS NOT NULL
)
SELECT identifier, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
