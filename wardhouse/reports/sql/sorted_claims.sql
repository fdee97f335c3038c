-- All claims of each class and month, in ascending order.
SELECT
    upper(encounterclass),
    date_trunc('month', stop_ts)::DATE,
    list(total_claim_cost ORDER BY total_claim_cost)
FROM encounters
WHERE encounterclass IS NOT NULL AND stop_ts IS NOT NULL AND total_claim_cost IS NOT NULL
GROUP BY ALL
