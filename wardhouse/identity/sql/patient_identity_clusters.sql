-- Each id with the least id that it can reach through shared names or addresses.
WITH RECURSIVE marks AS (
    SELECT DISTINCT
        id,
        birthdate,
        unnest(['name', 'home']) AS kind,
        nullif(lower(trim(unnest([first_name, address]), ' ')), '') AS one,
        nullif(lower(trim(unnest([last_name, zip]), ' ')), '') AS other
    FROM patients
    WHERE id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.id, b.id AS linked
    FROM marks a
    JOIN marks b USING (birthdate, kind, one, other)
),
reachable (id, reached) AS (
    SELECT id, id FROM marks
    UNION
    SELECT r.id, l.linked FROM reachable r JOIN links l ON l.id = r.reached
)
SELECT id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY id
