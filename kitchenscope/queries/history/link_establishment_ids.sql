-- Ids grouped by chains of shared contacts.
-- uses: clean_inspections
WITH RECURSIVE contacts AS (
    SELECT DISTINCT camis, building, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM clean_inspections
    WHERE camis IS NOT NULL AND building IS NOT NULL AND length(digits) = 10 AND digits <> '0000000000'
), reachable AS (
    SELECT camis, camis AS other FROM clean_inspections WHERE camis IS NOT NULL
    UNION
    SELECT reachable.camis, far.camis
    FROM reachable
    JOIN contacts AS near ON near.camis = reachable.other
    JOIN contacts AS far ON far.building = near.building AND far.digits = near.digits
)
SELECT camis, min(other) AS group_camis, count(*) AS group_size
FROM reachable
GROUP BY camis
