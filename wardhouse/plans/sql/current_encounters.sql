-- The winning message of each encounter id.
SELECT *, min(received_at) OVER (PARTITION BY id) AS first_received_at
FROM encounters
WHERE id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
        received_at DESC, start_ts DESC, stop_ts DESC, patient DESC, organization DESC, payer DESC,
        encounterclass DESC, code DESC, description DESC, base_encounter_cost DESC,
        total_claim_cost DESC, payer_coverage DESC, reasoncode DESC, reasondescription DESC
)
