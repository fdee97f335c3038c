-- What became of each day's silver rows.
WITH fed AS (
    SELECT
        MAP {
            'silver_patients': 'gold_dim_patient',
            'silver_payers': 'gold_dim_payer',
            'silver_encounters': 'gold_fact_encounter',
            'silver_procedures': 'gold_fact_procedure'
        }[table_name] AS table_name,
        day,
        count(*) AS silver_rows
    FROM stored_rows
    WHERE table_name LIKE 'silver%'
    GROUP BY ALL
),
judged AS (
    SELECT
        table_name,
        day,
        sum(copies)::BIGINT AS due,
        count(*) AS variants,
        count(reject_reason) AS rejected
    FROM (
        SELECT 'gold_dim_patient', load_date, copies, reject_reason FROM screened_patients
        UNION ALL SELECT 'gold_dim_payer', load_date, copies, reject_reason FROM screened_payers
        UNION ALL SELECT 'gold_fact_encounter', date, copies, reject_reason FROM screened_encounters
        UNION ALL SELECT 'gold_fact_procedure', date, copies, reject_reason FROM screened_procedures
    ) AS rows (table_name, day, copies, reject_reason)
    GROUP BY ALL
),
kept AS (SELECT table_name, day, count(*) AS kept FROM stored_rows GROUP BY ALL)
SELECT
    table_name,
    day AS load_date,
    silver_rows,
    silver_rows - coalesce(due, 0) AS not_due_rows,
    coalesce(due - variants, 0) AS copy_rows,
    coalesce(rejected, 0) AS rejected_rows,
    coalesce(variants - rejected, 0) - coalesce(kept, 0) AS unchanged_rows,
    coalesce(kept, 0) AS stored_rows,
    copy_rows + rejected_rows = 0 AS strict_pass
FROM fed
LEFT JOIN judged USING (table_name, day)
LEFT JOIN kept USING (table_name, day)
