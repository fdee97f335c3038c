-- The values that hold at least 1% of a column.
SELECT name, value, count(*) AS uses, sum(uses) OVER (PARTITION BY name)::BIGINT AS total
FROM (SELECT patient, encounter, code FROM procedures)
UNPIVOT (value FOR name IN (patient, encounter, code))
GROUP BY name, value
QUALIFY uses * 100 >= total
