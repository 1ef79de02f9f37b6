SELECT *, (attribute['cost.usd'])::DOUBLE AS cost_usd
FROM {{agent_records}}
WHERE regexp_full_match(attribute['cost.usd'], '-?\d{1,12}(\.\d+)?')
