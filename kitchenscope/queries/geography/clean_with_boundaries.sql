-- The cleaned rows with every boundary that strictly contains them, by counting ray crossings.
-- uses: located_rows
WITH edges AS (
    SELECT boundary_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM (
        SELECT boundary_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (SELECT boundary_id, unnest(flatten(geometry)) AS ring FROM zip_areas)
    )
), level_with_edges AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM (SELECT DISTINCT latitude, longitude FROM located_rows WHERE longitude IS NOT NULL)
    JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
), matches AS (
    SELECT latitude, longitude, boundary_id
    FROM level_with_edges
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND (side > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT
    row_seq,
    boundary_id,
    camis,
    inspection_date,
    coalesce(lpad(left(zip_areas.zipcode, 5), 5, '0'), located_rows.zipcode) AS zipcode,
    violation_code,
    violation_description,
    is_critical_description,
    score,
    grade,
    action,
    latitude,
    longitude,
    neighborhood
FROM located_rows
LEFT JOIN matches USING (latitude, longitude)
LEFT JOIN zip_areas USING (boundary_id)
