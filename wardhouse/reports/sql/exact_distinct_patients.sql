-- The true number of patients per payer and day, month and year.
SELECT payer, grain, date_trunc(grain, stop_ts)::DATE, count(DISTINCT patient)
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM encounters)
WHERE payer IS NOT NULL AND patient IS NOT NULL AND stop_ts IS NOT NULL
GROUP BY ALL
