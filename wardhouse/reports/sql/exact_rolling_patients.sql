-- The true number of patients per code in the thirty days up to each day.
WITH taken AS (
    FROM procedures WHERE code IS NOT NULL AND patient IS NOT NULL AND stop_ts IS NOT NULL
)
SELECT code, day, count(DISTINCT patient)
FROM (SELECT *, stop_ts::DATE + unnest(range(30))::INT AS day FROM taken)
WHERE day <= (SELECT max(stop_ts)::DATE FROM taken)
GROUP BY ALL
