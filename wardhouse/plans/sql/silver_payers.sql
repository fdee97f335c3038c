-- Every payer export row, cleaned.
SELECT
    ltrim(regexp_replace(id, $disallowed, ''), ' ') AS payer_id,
    payer_name,
    ltrim(regexp_replace(address, $disallowed, ''), ' ') AS address,
    ltrim(regexp_replace(city, $disallowed, ''), ' ') AS city,
    zip,
    export_date AS load_date
FROM payers
